"""Employee-directory checks and the effect of the directory on owner matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions import columns as C
from ticketlake.operators.silver import enrich_employees
from ticketlake.plans.entries import append_entries, next_batch, read_entries

VERSION_COLUMNS = ("EMP_SORT_NAME", "EMP_EMAIL_ADR", "EMP_CLASS_7", "EMP_MGR_ID")


def _is_padded(c: str) -> Column:
    return F.col(c) != C.strip_ws(c)


def directory_quality(employees: DataFrame) -> DataFrame:
    """Rows failing each of nine basic rules; every rule always has a row."""
    ids = employees.where(F.col("EMP_ID").isNotNull()).select(F.col("EMP_ID").alias("_known")).distinct()
    rows = employees.join(ids, employees["EMP_MGR_ID"] == ids["_known"], "left")
    user = C.local_part("EMP_EMAIL_ADR")
    rules = [
        ("missing_emp_id", F.col("EMP_ID").isNull()),
        ("missing_name", F.col("EMP_SORT_NAME").isNull()),
        ("missing_email", F.col("EMP_EMAIL_ADR").isNull()),
        ("email_without_at", F.col("EMP_EMAIL_ADR").isNotNull() & (F.instr("EMP_EMAIL_ADR", "@") == 0)),
        ("empty_username", user == ""),
        ("missing_department", F.col("EMP_CLASS_7").isNull() | (C.strip_ws("EMP_CLASS_7") == "")),
        (
            "padded_value",
            F.coalesce(_is_padded("EMP_SORT_NAME"), F.lit(False))
            | F.coalesce(_is_padded("EMP_EMAIL_ADR"), F.lit(False))
            | F.coalesce(_is_padded("EMP_CLASS_7"), F.lit(False)),
        ),
        ("dangling_manager", F.col("EMP_MGR_ID").isNotNull() & F.col("_known").isNull()),
        ("self_manager", F.col("EMP_MGR_ID") == F.col("EMP_ID")),
    ]
    counts = rows.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in rules],
    )
    stacked = F.array(
        *[F.struct(F.lit(n).alias("rule"), F.col(n).alias("failed"), F.col("_rows").alias("rows")) for n, _ in rules]
    )
    return counts.select(F.inline(stacked))


def duplicate_employees(employees: DataFrame) -> DataFrame:
    """Employee ids on two or more rows: versions, files and departments."""
    version = F.struct(*VERSION_COLUMNS)
    return (
        employees.where(F.col("EMP_ID").isNotNull())
        .groupBy("EMP_ID")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(version).alias("distinct_versions"),
            F.count_distinct("landing_file").alias("files"),
            F.array_sort(F.collect_set("EMP_CLASS_7")).alias("departments"),
        )
        .where(F.col("rows") >= 2)
    )


def department_variants(employees: DataFrame) -> DataFrame:
    """Each raw department spelling with its upper-cased and trimmed forms."""
    return employees.groupBy(F.col("EMP_CLASS_7").alias("raw_department")).agg(
        F.count_distinct("EMP_ID").alias("employees"), F.count(F.lit(1)).alias("rows")
    ).select(
        "raw_department",
        F.upper("raw_department").alias("standardized"),
        F.upper(C.strip_ws("raw_department")).alias("trimmed_standardized"),
        "employees",
        "rows",
    )


def complaints_per_key(complaints: DataFrame) -> DataFrame:
    """Complaint rows per assignee local part (map-side combined)."""
    return complaints.groupBy(C.local_part("AssignedUserName").alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows")
    )


def ambiguous_usernames(employees: DataFrame, complaints: DataFrame) -> DataFrame:
    """Usernames held by two or more employee ids (NULL id counting as one)."""
    enriched = enrich_employees(employees)
    held = (
        enriched.where(F.col("username").isNotNull())
        .groupBy("username")
        .agg(
            (F.count_distinct("EMP_ID") + F.max(F.col("EMP_ID").isNull().cast("int"))).alias("employees"),
            F.array_sort(F.collect_set("EMP_ID")).alias("emp_ids"),
        )
        .where(F.col("employees") >= 2)
    )
    per_key = complaints_per_key(complaints)
    return held.join(per_key, held["username"] == per_key["_key"], "left").select(
        "username",
        F.col("employees").cast("bigint").alias("employees"),
        "emp_ids",
        F.coalesce("_rows", F.lit(0).cast("bigint")).alias("complaints"),
    )


def unmatched_assignees(complaints: DataFrame, employees: DataFrame) -> DataFrame:
    """Assignee values whose local part matches no username, with counts and
    whether a case- and space-insensitive match exists."""
    users = enrich_employees(employees).where(F.col("username").isNotNull())
    exact = users.select(F.col("username").alias("_u")).distinct()
    loose = users.select(C.norm_text("username").alias("_n")).distinct()
    keyed = complaints.withColumn("_key", C.local_part("AssignedUserName"))
    unmatched = keyed.join(exact, keyed["_key"] == exact["_u"], "left_anti")
    per = unmatched.groupBy("AssignedUserName").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_distinct("CompanyName").alias("distinct_customers"),
    )
    per = per.withColumn("_n", C.norm_text(C.local_part("AssignedUserName")))
    return per.join(loose.withColumn("_hit", F.lit(True)), "_n", "left").select(
        F.col("AssignedUserName").alias("assigned_user_name"),
        "complaints",
        "distinct_customers",
        F.coalesce("_hit", F.lit(False)).alias("near_match"),
    )


def owner_fanout(complaints: DataFrame, employees: DataFrame) -> DataFrame:
    """Complaint rows whose username matches several directory rows.

    Directory rows are summarised per username first, so the join adds one
    row per complaint instead of one per match."""
    per_user = (
        enrich_employees(employees)
        .where(F.col("username").isNotNull())
        .groupBy("username")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.array_sort(
                F.collect_set(F.coalesce("department_standardized", F.lit(C.UNASSIGNED_DEPARTMENT)))
            ).alias("departments"),
        )
        .where(F.col("matches") >= 2)
    )
    keyed = complaints.select(
        "landing_file", "line_no", "TaskListItemID", C.local_part("AssignedUserName").alias("local_part")
    )
    return keyed.join(per_user, keyed["local_part"] == per_user["username"]).select(
        "landing_file", "line_no", "TaskListItemID", "local_part", "matches", "departments"
    )


def domain_mismatch(complaints: DataFrame, employees: DataFrame) -> DataFrame:
    """(complaint, employee) pairs matched by username whose domains differ."""
    enriched = enrich_employees(employees).select("username", "email_domain", "EMP_ID", "EMP_EMAIL_ADR")
    keyed = complaints.where(F.instr("AssignedUserName", "@") > 0).select(
        "landing_file",
        "line_no",
        "TaskListItemID",
        "AssignedUserName",
        C.local_part("AssignedUserName").alias("_key"),
        C.domain_part("AssignedUserName").alias("_domain"),
    )
    pairs = keyed.join(enriched, keyed["_key"] == enriched["username"])
    return pairs.where(~F.col("_domain").eqNullSafe(F.col("email_domain"))).select(
        "landing_file", "line_no", "TaskListItemID", "AssignedUserName", "EMP_ID", "EMP_EMAIL_ADR"
    )


def _with_landed(employees: DataFrame, files: DataFrame) -> DataFrame:
    return employees.join(
        files.select(F.col("file_name").alias("landing_file"), "landed_at"), "landing_file"
    )


def extract_changes(employees: DataFrame, files: DataFrame) -> DataFrame:
    """Employees whose record in later extracts differs from the first extract."""
    rows = _with_landed(employees, files).where(F.col("EMP_ID").isNotNull())
    first_landed = files.where(F.col("folder") == "employees").agg(F.min("landed_at")).scalar()
    order = F.struct("landed_at", "line_no")
    rec = F.struct(*VERSION_COLUMNS)
    sides = rows.withColumn("_base", F.col("landed_at") == first_landed)
    reps = sides.groupBy("EMP_ID", "_base").agg(F.max_by(rec, order).alias("r"))
    old = reps.where("_base").select("EMP_ID", F.col("r").alias("o"))
    new = reps.where(~F.col("_base")).select("EMP_ID", F.col("r").alias("n"))
    both = old.join(new, "EMP_ID")
    changed = F.filter(
        F.array(
            *[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in VERSION_COLUMNS]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        both.select(
            "EMP_ID",
            changed.alias("changed_columns"),
            F.col("o.EMP_CLASS_7").alias("old_department"),
            F.col("n.EMP_CLASS_7").alias("new_department"),
        ).where(F.size("changed_columns") > 0)
    )


SPAN_KEY = ["EMP_ID", "valid_from"]
SPANS = "EMP_ID long, EMP_SORT_NAME string, EMP_EMAIL_ADR string, EMP_CLASS_7 string, EMP_MGR_ID long, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Validity intervals per employee version."""
    return read_entries(spark, table, SPAN_KEY, SPANS)


def merge_extracts(employees: DataFrame, files: DataFrame, table: str) -> None:
    """Merge the extracts that landed since the last change into the stored history, one by one.

    Of each employee, an extract contributes the version on its largest line. Where
    that differs from the current one, the current span is closed and a new one
    begins; nothing else is written. There are as many steps as new extracts."""
    spark = employees.sparkSession
    rows = _with_landed(employees, files).where(F.col("EMP_ID").isNotNull())
    done = read_history(spark, table).agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    landed = rows.select("landed_at").distinct()
    for extract in landed.where(F.lit(True) if done is None else F.col("landed_at") > C.wall_clock(done)).orderBy("landed_at").collect():
        at = C.wall_clock(extract.landed_at)
        said = rows.where(F.col("landed_at") == at).groupBy("EMP_ID").agg(F.max_by(F.struct(*VERSION_COLUMNS), "line_no").alias("new"))
        current = read_history(spark, table).where("is_current").select("EMP_ID", F.struct(*VERSION_COLUMNS).alias("old"), "valid_from")
        changed = said.join(current, "EMP_ID", "left").where(F.col("valid_from").isNull() | ~F.col("old").eqNullSafe(F.col("new")))
        span = lambda version, start, end: F.struct(F.col(version).alias("version"), start.alias("valid_from"), end.alias("valid_to"))
        spans = F.array_compact(F.array(span("new", at, F.lit(None).cast("timestamp_ntz")), F.when(F.col("valid_from").isNotNull(), span("old", F.col("valid_from"), at))))
        spans = changed.select("EMP_ID", F.inline(spans)).select("EMP_ID", "version.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
        append_entries(spans, table, next_batch(spark, table), SPAN_KEY)


def relabel_impact(complaints: DataFrame, employees: DataFrame, files: DataFrame, t1, t2) -> DataFrame:
    """Complaint rows whose set of owner departments differs between the
    directory as of ``t1`` and as of ``t2``.

    The directory is reduced to one row per username with its department
    sets at both times, complaints to one count per username; the join of
    the two summaries gives the answer without pairing rows."""
    dept = F.coalesce("department_standardized", F.lit(C.UNASSIGNED_DEPARTMENT))
    enriched = enrich_employees(_with_landed(employees, files), keep=["landed_at"]).where(
        F.col("username").isNotNull()
    )

    def labels(t) -> Column:
        vals = F.array_sort(F.collect_set(F.when(F.col("landed_at") <= C.wall_clock(t), dept)))
        return F.when(F.size(vals) > 0, F.array_join(vals, "|"))

    per_user = enriched.groupBy("username").agg(labels(t1).alias("_d1"), labels(t2).alias("_d2"))
    per_key = complaints_per_key(complaints)
    joined = per_key.join(per_user, per_key["_key"] == per_user["username"], "left")
    before = F.coalesce("_d1", F.lit(C.UNASSIGNED_DEPARTMENT))
    after = F.coalesce("_d2", F.lit(C.UNASSIGNED_DEPARTMENT))
    return (
        joined.select(before.alias("before"), after.alias("after"), "_rows")
        .where(F.col("before") != F.col("after"))
        .groupBy("before", "after")
        .agg(F.sum("_rows").alias("rows"))
    )
