"""Reports over the history of scheduled runs.

A row becomes visible at one run (its *arrival*) and stays visible; see
:func:`complaint_arrivals`. Instead of recomputing a report once per run
(rows times runs), rows are first combined into small groups (creation
date, arrival run, ...), each group's contribution is turned into an
interval of run positions per age bucket, and a sweep (+n where an
interval opens, -n after it closes, then a running sum over the run
position) yields the figures of every run. Everything after the first
aggregation scales with the run calendar, not with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions import columns as C
from ticketlake.operators.runs import first_run_at_or_after, ordered_runs
from ticketlake.plans.entries import append_entries, next_batch, read_entries
from ticketlake.plans.storage import materialize

NOT_PRESENT = "NOT_PRESENT"
# Smallest and largest days_open of each bucket (None: unbounded).
BUCKET_RANGES = (
    (C.NEW, None, C.NEW_MAX_DAYS),
    (C.ACTIVE, C.NEW_MAX_DAYS + 1, C.ACTIVE_MAX_DAYS),
    (C.AGING, C.ACTIVE_MAX_DAYS + 1, C.AGING_MAX_DAYS),
    (C.CRITICAL, C.AGING_MAX_DAYS + 1, None),
)


def file_arrivals(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Per file: its first run and the first full refresh after its last write."""
    f = files.select("file_name", "folder", "landed_at", "last_modified_at", "lines_at_landing")
    f = first_run_at_or_after(f, "landed_at", runs, "first")
    return first_run_at_or_after(f, "last_modified_at", runs.where("full_refresh"), "rec")


def complaint_arrivals(complaints: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """Complaint rows with ``arrival``: the run id at which each becomes visible.

    A line present when its file landed arrives with the file's first run;
    a line appended later arrives with the first run that reads the whole
    file: the first run itself if the file was complete by then, else the
    first full refresh after the file's last write (NULL: never)."""
    fa = file_arrivals(files, runs).select(
        F.col("file_name").alias("landing_file"),
        "lines_at_landing",
        "last_modified_at",
        "first_run_id",
        "first_run_ts",
        "rec_run_id",
    )
    rows = complaints.join(fa, "landing_file")
    on_time = (F.col("line_no") <= F.col("lines_at_landing")) | (
        F.col("first_run_ts") >= F.col("last_modified_at")
    )
    return rows.withColumn(
        "arrival", F.when(on_time, F.col("first_run_id")).otherwise(F.col("rec_run_id"))
    ).where(F.col("arrival").isNotNull())


def employee_arrivals(employees: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    fa = file_arrivals(files, runs).select(F.col("file_name").alias("landing_file"), "first_run_id")
    return (
        employees.join(fa, "landing_file")
        .withColumn("arrival", F.col("first_run_id"))
        .where(F.col("arrival").isNotNull())
    )


def _positions(runs: DataFrame) -> DataFrame:
    """run_id -> position (1..R), as_of and the previous run's as_of."""
    return ordered_runs(runs).select("run_id", F.col("idx").alias("pos"), "as_of", "prev_as_of")


def _day_lookup(runs: DataFrame) -> DataFrame:
    """Per calendar day x of the run span: first position with as_of >= x and
    last position with as_of <= x."""
    pos = _positions(runs)
    span = pos.agg(F.min("as_of").alias("lo"), F.max("as_of").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("x"))
    per_day = pos.groupBy("as_of").agg(F.min("pos").alias("p_min"), F.max("pos").alias("p_max"))
    j = days.join(per_day, days["x"] == per_day["as_of"], "left")
    w_after = Window.orderBy("x").rowsBetween(0, Window.unboundedFollowing)
    w_before = Window.orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    return j.select(
        "x",
        F.min("p_min").over(w_after).alias("first_ge"),
        F.max("p_max").over(w_before).alias("last_le"),
    )


def _bucket_intervals(df: DataFrame, runs: DataFrame, start: str) -> DataFrame:
    """For rows with ``created_date`` and a first visible position ``start``:
    one row per age bucket the row is in at some visible run, with the
    position interval [lo, hi] of those runs. NULL dates are Critical
    throughout."""
    pos = _positions(runs)
    bounds = pos.agg(F.min("as_of").alias("_amin"), F.max("as_of").alias("_amax"), F.max("pos").alias("_pmax"))
    lookup = _day_lookup(runs)
    amin, amax, pmax = (bounds.select(c).scalar() for c in ("_amin", "_amax", "_pmax"))

    specs = []
    for name, lo, hi in BUCKET_RANGES:
        specs.append(
            F.struct(
                F.lit(name).alias("age_category"),
                (F.date_add("created_date", lo) if lo is not None else F.lit(None).cast("date")).alias("_from"),
                (F.date_add("created_date", hi) if hi is not None else F.lit(None).cast("date")).alias("_to"),
            )
        )
    dated = df.where(F.col("created_date").isNotNull()).select("*", F.inline(F.array(*specs)))
    first = lookup.select(F.col("x").alias("_fx"), F.col("first_ge").alias("_lo_pos"))
    last = lookup.select(F.col("x").alias("_tx"), F.col("last_le").alias("_hi_pos"))
    from_day = F.greatest(F.coalesce("_from", amin), amin)
    to_day = F.least(F.coalesce("_to", amax), amax)
    dated = (
        dated.withColumn("_fd", from_day)
        .withColumn("_td", to_day)
        .join(first, F.col("_fd") == F.col("_fx"), "left")
        .join(last, F.col("_td") == F.col("_tx"), "left")
        .withColumn(
            "_lo_pos",
            F.when(F.col("_from").isNotNull() & (F.col("_from") > amax), None).otherwise(F.col("_lo_pos")),
        )
        .withColumn(
            "_hi_pos",
            F.when(F.col("_to").isNotNull() & (F.col("_to") < amin), None).otherwise(F.col("_hi_pos")),
        )
        .drop("_from", "_to", "_fd", "_td", "_fx", "_tx")
    )
    undated = df.where(F.col("created_date").isNull()).select(
        "*",
        F.lit(C.CRITICAL).alias("age_category"),
        F.lit(1).alias("_lo_pos"),
        pmax.alias("_hi_pos"),
    )
    both = dated.unionByName(undated)
    lo = F.when(F.col("_lo_pos").isNotNull(), F.greatest(F.col("_lo_pos"), F.col(start)))
    return both.withColumn("lo", lo).withColumn(
        "hi", F.col("_hi_pos")
    ).where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi"))).drop(
        "_lo_pos", "_hi_pos"
    )


def sweep(intervals: DataFrame, keys: list[str], measures: list[str], last_pos: Column) -> DataFrame:
    """Sum ``measures`` of the intervals [lo, hi] covering each run position.

    Returns (keys, pos, measures) for every position where some interval is
    open. Work is grouped by ``keys`` and bounded by the number of runs."""
    opened = intervals.select(*keys, F.col("lo").alias("pos"), *[F.col(m) for m in measures])
    closed = intervals.select(*keys, (F.col("hi") + 1).alias("pos"), *[(-F.col(m)).alias(m) for m in measures])
    deltas = opened.unionByName(closed).groupBy(*keys, "pos").agg(*[F.sum(m).alias(m) for m in measures])
    w = Window.partitionBy(*keys).orderBy("pos")
    running = deltas.select(
        *keys,
        "pos",
        F.lead("pos").over(w).alias("_next"),
        *[F.sum(m).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(m) for m in measures],
    )
    upto = F.least(F.coalesce(F.col("_next") - 1, last_pos), last_pos)
    return (
        running.where(F.col("pos") <= last_pos)
        .select(*keys, F.explode(F.sequence("pos", upto)).alias("pos"), *measures)
    )


def _merge_intervals(df: DataFrame, keys: list[str]) -> DataFrame:
    """Union of the [lo, hi] intervals of each key group (adjacent ones join).

    Of intervals with the same ``lo`` only the longest counts; dropping the rest
    first leaves a group at most one row per run position."""
    df = df.groupBy(*keys, "lo").agg(F.max("hi").alias("hi"))
    w = Window.partitionBy(*keys).orderBy("lo", "hi")
    reach = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = df.select(*keys, "lo", "hi").withColumn(
        "_new", F.when(reach.isNull() | (F.col("lo") > reach + 1), 1).otherwise(0)
    ).withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy(*keys, "_island").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_island")


def owner_versions(complaints: DataFrame, employees: DataFrame) -> DataFrame:
    """Owner-matched rows with the first run position each is valid from and
    the last (``end_pos``, NULL: open-ended).

    ``complaints`` holds (``_key``, ``arrival_pos``, ``created_date``,
    ``customer``, ``n``) groups; ``employees`` holds (``username``, ``dept``,
    ``e_pos``, ``employees``) groups. A match is valid once both sides are visible; the unmatched
    row is valid until the first match becomes visible."""
    e = employees.select(F.col("username").alias("_u"), "dept", "e_pos", "employees")
    j = complaints.join(e, complaints["_key"] == e["_u"], "left")
    start = F.greatest("arrival_pos", "e_pos")
    matched = j.where(F.col("_u").isNotNull()).select(
        "created_date", "customer", (F.col("n") * F.col("employees")).alias("n"),
        F.coalesce("dept", F.lit(C.UNASSIGNED_DEPARTMENT)).alias("owner_department"),
        start.alias("start_pos"), F.lit(None).cast("int").alias("end_pos"),
    )
    first_match = j.groupBy("_key", "arrival_pos", "created_date", "customer", "n").agg(
        F.min(F.when(F.col("_u").isNotNull(), start)).alias("_m")
    )
    unmatched = first_match.where(F.col("_m").isNull() | (F.col("_m") > F.col("arrival_pos"))).select(
        "created_date",
        "customer",
        "n",
        F.lit(C.UNASSIGNED_DEPARTMENT).alias("owner_department"),
        F.col("arrival_pos").alias("start_pos"),
        (F.col("_m") - 1).cast("int").alias("end_pos"),
    )
    return matched.unionByName(unmatched)


def _with_pos(df: DataFrame, runs: DataFrame, col: str, out: str) -> DataFrame:
    p = _positions(runs).select(F.col("run_id").alias("_rid"), F.col("pos").alias(out))
    return df.join(p, F.col(col) == F.col("_rid")).drop("_rid")


def _arrived_rows(complaints: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """The complaint columns the history reports use, with the arrival
    position, written once so later steps do not rescan the input."""
    rows = complaint_arrivals(
        complaints.select("landing_file", "line_no", "AssignedUserName", "TaskListItemCreated", "CompanyName"),
        files,
        runs,
    )
    rows = _with_pos(rows, runs, "arrival", "arrival_pos").select(
        "AssignedUserName", "TaskListItemCreated", "CompanyName", "arrival_pos"
    )
    return materialize(rows, "arrivals")


def _complaint_groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy(
        C.local_part("AssignedUserName").alias("_key"),
        "arrival_pos",
        C.to_date("TaskListItemCreated").alias("created_date"),
        F.col("CompanyName").alias("customer"),
    ).agg(F.count(F.lit(1)).alias("n"))


def _arrived_employees(employees: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    rows = employee_arrivals(
        employees.select("landing_file", "EMP_ID", "EMP_EMAIL_ADR", "EMP_CLASS_7"), files, runs
    )
    return _with_pos(rows, runs, "arrival", "e_pos").select("EMP_ID", "EMP_EMAIL_ADR", "EMP_CLASS_7", "e_pos")


def _employee_keys(rows: DataFrame) -> DataFrame:
    """Directory rows (``employees``) per username, department and arrival: employees
    who share a username then multiply counts, not rows."""
    username = C.local_part("EMP_EMAIL_ADR")
    return rows.where(username.isNotNull()).groupBy(
        username.alias("username"), F.upper("EMP_CLASS_7").alias("dept"), "e_pos"
    ).agg(F.count(F.lit(1)).alias("employees"))


def _bucket_sweep_inputs(versions: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """Interval rows with measures n, n_dated, n_crit and s_days (n * epoch day)."""
    iv = _bucket_intervals(versions, runs, "start_pos")
    iv = iv.withColumn("hi", F.when(F.col("end_pos").isNotNull(), F.least("hi", "end_pos")).otherwise(F.col("hi")))
    iv = iv.where(F.col("lo") <= F.col("hi"))
    dated = F.col("created_date").isNotNull()
    return iv.select(
        *keys,
        "customer",
        "lo",
        "hi",
        F.col("n").cast("long").alias("n"),
        F.when(dated, F.col("n")).otherwise(0).cast("long").alias("n_dated"),
        F.when(dated & (F.col("age_category") == C.CRITICAL), F.col("n")).otherwise(0).cast("long").alias("n_crit"),
        F.when(dated, F.col("n") * F.unix_date("created_date")).otherwise(0).cast("long").alias("s_days"),
    )


def _avg_days(as_of: Column) -> Column:
    return C.round1(
        F.when(
            F.col("n_dated") > 0,
            (F.unix_date(as_of) * F.col("n_dated") - F.col("s_days")) / F.col("n_dated"),
        )
    )


SNAPSHOT_KEY = ["run_id", "owner_department", "age_category"]
SNAPSHOTS = "run_id long, owner_department string, age_category string, as_of date, total_complaints long, unique_customers long, critical_count long, avg_days_open double"


def read_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """The summaries of all runs stored so far."""
    return read_entries(spark, table, SNAPSHOT_KEY, SNAPSHOTS)


def append_snapshots(complaints: DataFrame, employees: DataFrame, files: DataFrame, runs: DataFrame, table: str) -> None:
    """Append the summaries of the runs after the last stored one; those stored stay as they are."""
    spark = complaints.sparkSession
    last = read_snapshots(spark, table).agg(F.max("run_id")).first()[0]
    first = _positions(runs).where(F.lit(True) if last is None else F.col("run_id") > last).agg(F.min("pos")).first()[0]
    if first is not None:
        new = backlog_snapshots(complaints, employees, files, runs, first)
        append_entries(new, table, next_batch(spark, table), SNAPSHOT_KEY)


def backlog_snapshots(complaints: DataFrame, employees: DataFrame, files: DataFrame, runs: DataFrame, first: int = 1) -> DataFrame:
    """The department-by-bucket summary as each run saw it, from the ``first`` run on."""
    groups = _complaint_groups(_arrived_rows(complaints, files, runs))
    versions = owner_versions(groups, _employee_keys(_arrived_employees(employees, files, runs)))
    keys = ["owner_department", "age_category"]
    seen = _bucket_sweep_inputs(versions, runs, keys).where(F.col("hi") >= first)
    iv = materialize(seen.withColumn("lo", F.greatest("lo", F.lit(first))), "history")
    last_pos = _positions(runs).agg(F.max("pos")).scalar()
    totals = sweep(iv, keys, ["n", "n_dated", "n_crit", "s_days"], last_pos)
    custs = _merge_intervals(iv.where(F.col("customer").isNotNull()), [*keys, "customer"]).withColumn(
        "c", F.lit(1).cast("long")
    )
    distinct = sweep(custs, keys, ["c"], last_pos)
    pos = _positions(runs)
    j = totals.where(F.col("n") > 0).join(distinct, [*keys, "pos"], "left").join(pos, "pos")
    return j.select(
        "run_id",
        "owner_department",
        "age_category",
        "as_of",
        F.col("n").alias("total_complaints"),
        F.coalesce("c", F.lit(0).cast("long")).alias("unique_customers"),
        F.col("n_crit").alias("critical_count"),
        _avg_days(F.col("as_of")).alias("avg_days_open"),
    )


def _cumulative_first_seen(df: DataFrame, key: str, runs: DataFrame, name: str) -> DataFrame:
    """Per run position: distinct non-NULL ``key`` values visible so far."""
    first = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("arrival_pos").alias("pos"))
    per = first.groupBy("pos").agg(F.count(F.lit(1)).alias("_d"))
    pos = _positions(runs).select("pos")
    w = Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return pos.join(per, "pos", "left").select(
        "pos", F.coalesce(F.sum("_d").over(w), F.lit(0)).cast("long").alias(name)
    )


def kpi_history(complaints: DataFrame, employees: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """The executive summary row as each run would have produced it."""
    pos = _positions(runs)
    last_pos = pos.agg(F.max("pos")).scalar()
    rows = _arrived_rows(complaints, files, runs)
    emps = _arrived_employees(employees, files, runs)
    w = Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    arrivals = rows.groupBy(F.col("arrival_pos").alias("pos")).agg(F.count(F.lit(1)).alias("_a"))
    opened = pos.select("pos").join(arrivals, "pos", "left").select(
        "pos", F.coalesce(F.sum("_a").over(w), F.lit(0)).cast("long").alias("total_open_complaints")
    )
    customers = _cumulative_first_seen(rows, "CompanyName", runs, "unique_customers")
    staff = _cumulative_first_seen(
        emps.withColumnRenamed("e_pos", "arrival_pos"), "EMP_ID", runs, "total_employees"
    )

    groups = _complaint_groups(rows)
    plain = groups.select(
        "created_date", "customer", "n", F.lit("ALL").alias("owner_department"),
        F.col("arrival_pos").alias("start_pos"), F.lit(None).cast("int").alias("end_pos"),
    )
    iv = _bucket_sweep_inputs(plain, runs, ["age_category"])
    by_bucket = sweep(iv, ["age_category"], ["n", "n_dated", "s_days"], last_pos)
    ages = by_bucket.groupBy("pos").agg(
        F.sum(F.when(F.col("age_category") == C.CRITICAL, F.col("n")).otherwise(0)).alias("critical_aged_complaints"),
        F.sum(F.when(F.col("age_category") == C.NEW, F.col("n")).otherwise(0)).alias("new_complaints"),
        F.sum("n_dated").alias("n_dated"),
        F.sum("s_days").alias("s_days"),
    )
    versions = owner_versions(groups, _employee_keys(emps))
    dept_iv = versions.select(
        "owner_department", F.col("start_pos").alias("lo"), F.coalesce("end_pos", F.lit(last_pos)).alias("hi")
    ).where(F.col("lo") <= F.col("hi"))
    depts = sweep(
        _merge_intervals(dept_iv, ["owner_department"]).withColumn("c", F.lit(1).cast("long")),
        ["owner_department"],
        ["c"],
        last_pos,
    ).groupBy("pos").agg(F.count(F.lit(1)).alias("departments_handling_complaints"))
    j = (
        pos.join(opened, "pos")
        .join(customers, "pos")
        .join(staff, "pos")
        .join(ages, "pos", "left")
        .join(depts, "pos", "left")
        .join(runs.select("run_id", "run_ts"), "run_id")
    )
    z = F.lit(0).cast("long")
    return j.select(
        "run_id",
        "as_of",
        "total_open_complaints",
        "unique_customers",
        "total_employees",
        F.coalesce(F.col("critical_aged_complaints").cast("long"), z).alias("critical_aged_complaints"),
        F.coalesce(F.col("new_complaints").cast("long"), z).alias("new_complaints"),
        _avg_days(F.col("as_of")).alias("avg_age_days"),
        F.coalesce("departments_handling_complaints", z).alias("departments_handling_complaints"),
        F.col("run_ts").alias("report_generated_at"),
    )


def bucket_of(days: Column) -> Column:
    return C.age_bucket(days)


def bucket_transitions(complaints: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows that changed age bucket from the previous run, or are new to it."""
    pos = _positions(runs)
    rows = _with_pos(complaint_arrivals(complaints, files, runs), runs, "arrival", "arrival_pos")
    groups = rows.groupBy("arrival_pos", C.to_date("TaskListItemCreated").alias("d")).agg(
        F.count(F.lit(1)).alias("n")
    )
    at = pos.select(F.col("pos").alias("arrival_pos"), F.col("as_of").alias("_a_as_of"))
    arrivals = groups.join(at, "arrival_pos").where(F.col("arrival_pos") > 1).select(
        F.col("arrival_pos").alias("pos"),
        F.lit(NOT_PRESENT).alias("from_category"),
        bucket_of(C.days_between("d", "_a_as_of")).alias("to_category"),
        "n",
    )
    steps = pos.where(F.col("prev_as_of").isNotNull() & (F.col("as_of") > F.col("prev_as_of")))
    thresholds = [lo for _, lo, _ in BUCKET_RANGES if lo is not None]
    cand = steps.select(
        "pos",
        "as_of",
        "prev_as_of",
        F.explode(
            F.flatten(
                F.array(
                    *[
                        F.sequence(F.date_sub("prev_as_of", t - 1), F.date_sub("as_of", t))
                        for t in thresholds
                    ]
                )
            )
        ).alias("d"),
    ).distinct()
    cross = cand.select(
        "pos",
        "d",
        bucket_of(C.days_between("d", "prev_as_of")).alias("from_category"),
        bucket_of(C.days_between("d", "as_of")).alias("to_category"),
    ).where(F.col("from_category") != F.col("to_category"))
    moved = groups.where(F.col("d").isNotNull()).join(cross, "d").where(F.col("arrival_pos") < F.col("pos")).select(
        "pos", "from_category", "to_category", "n"
    )
    both = arrivals.unionByName(moved).where(F.col("from_category") != F.col("to_category"))
    return (
        both.groupBy("pos", "from_category", "to_category")
        .agg(F.sum("n").alias("rows"))
        .join(pos.select("pos", "run_id"), "pos")
        .select("run_id", "from_category", "to_category", "rows")
    )


def late_arrivals(complaints: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """Creation dates that gained rows after their trend row was first published."""
    pos = _positions(runs)
    rows = _with_pos(complaint_arrivals(complaints, files, runs), runs, "arrival", "arrival_pos")
    per = (
        rows.where(F.col("TaskListItemCreated").isNotNull())
        .groupBy(C.to_date("TaskListItemCreated").alias("created_date"), "arrival_pos")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("created_date")
    per = per.withColumn("_first", F.min("arrival_pos").over(w))
    late = per.where(F.col("arrival_pos") > F.col("_first")).join(
        pos.select(F.col("pos").alias("arrival_pos"), F.col("as_of").alias("_as_of")), "arrival_pos"
    )
    agg = late.groupBy("created_date", "_first").agg(
        F.sum("n").alias("late_rows"),
        F.max("arrival_pos").alias("_last"),
        F.max(C.days_between("created_date", "_as_of")).alias("max_delay_days"),
    )
    ids = pos.select("pos", "run_id")
    return (
        agg.join(ids.select(F.col("pos").alias("_first"), F.col("run_id").alias("first_published_run_id")), "_first")
        .join(ids.select(F.col("pos").alias("_last"), F.col("run_id").alias("last_revised_run_id")), "_last")
        .select("created_date", "first_published_run_id", "late_rows", "last_revised_run_id", "max_delay_days")
    )


def trend_revisions(complaints: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run after the first: earlier dates whose trend counts changed."""
    pos = _positions(runs)
    rows = _with_pos(complaint_arrivals(complaints, files, runs), runs, "arrival", "arrival_pos")
    per = rows.where(F.col("TaskListItemCreated").isNotNull()).groupBy(
        F.col("arrival_pos").alias("pos"), C.to_date("TaskListItemCreated").alias("d")
    ).agg(F.count(F.lit(1)).alias("n"))
    old = per.join(pos.select("pos", "prev_as_of"), "pos").where(F.col("d") < F.col("prev_as_of"))
    agg = old.groupBy("pos").agg(
        F.count(F.lit(1)).alias("revised_dates"),
        F.sum("n").alias("rows_added_to_old_dates"),
        F.min("d").alias("oldest_revised_date"),
    )
    z = F.lit(0).cast("long")
    return (
        pos.where(F.col("prev_as_of").isNotNull())
        .join(agg, "pos", "left")
        .select(
            "run_id",
            F.coalesce("revised_dates", z).alias("revised_dates"),
            F.coalesce(F.col("rows_added_to_old_dates").cast("long"), z).alias("rows_added_to_old_dates"),
            "oldest_revised_date",
        )
    )
