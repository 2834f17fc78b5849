"""Reports per owner department over the owner-matched complaint rows.

Inputs are :func:`ticketlake.operators.silver.attach_owners` results,
optionally carrying extra complaint columns (``keep=``). Reports per single
owner take the complaints and the directory instead: a username that many
employees share, such as the empty one, would pair each of its complaints with
each of them, so these reports total complaints per username first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import columns as C
from ticketlake.operators.stats import join_keys
from ticketlake.plans.storage import materialize


def bucket_rollup(with_owners: DataFrame) -> DataFrame:
    """Department x bucket counts, department subtotals (bucket NULL) and a
    grand total (both NULL). Distinct customers are counted per group."""
    return with_owners.rollup("owner_department", "age_category").agg(
        F.count(F.lit(1)).alias("total_complaints"),
        F.sum("is_critical").cast("bigint").alias("critical_count"),
        F.count_distinct("customer").alias("unique_customers"),
    )


def channel_mix(with_owners: DataFrame) -> DataFrame:
    """Rows per (department, channel) and their share of the department."""
    counts = with_owners.groupBy("owner_department", "Channel").agg(
        F.count(F.lit(1)).alias("complaints")
    )
    dept_rows = F.sum("complaints").over(Window.partitionBy("owner_department"))
    return counts.withColumn("share_pct", F.col("complaints") * 100.0 / dept_rows)


def customers_per_owner(seen: DataFrame, links: DataFrame, owner: list[str], by: list[str]) -> DataFrame:
    """Distinct customers per ``owner`` and ``by`` over all of an owner's usernames.

    ``seen`` has one row per (``_key``, ``by``, ``customer``), ``links`` one per
    (``_key``, ``owner``). The username with most customers counts as a whole; only
    customers of an owner's other usernames are looked up one by one."""
    seen = seen.where(F.col("customer").isNotNull()).select("_key", *by, "customer")
    linked = links.join(seen.groupBy("_key").agg(F.count(F.lit(1)).alias("_size")), "_key")
    main = linked.groupBy(*owner).agg(F.max_by("_key", F.struct("_size", "_key")).alias("_main"))
    whole = main.join(seen.groupBy(F.col("_key").alias("_main"), *by).agg(F.count(F.lit(1)).alias("_n")), "_main")
    others = join_keys(linked, main, owner).where(F.col("_key") != F.col("_main")).join(seen, "_key")
    new = others.select(*owner, "_main", *by, "customer").distinct().join(
        seen.withColumnRenamed("_key", "_main"), ["_main", *by, "customer"], "left_anti"
    )
    both = whole.select(*owner, *by, "_n").unionByName(new.select(*owner, *by, F.lit(1).cast("long").alias("_n")))
    return both.groupBy(*owner, *by).agg(F.sum("_n").alias("distinct_customers"))


def critical_by_owner_month(categorized: DataFrame, enriched: DataFrame) -> DataFrame:
    """Critical rows and distinct customers per owner, department and creation month."""
    owner, month = ["owner_name", "owner_department"], "created_year_month"
    # a missing assignee gets a key of its own, which no username has
    key = F.coalesce(F.concat(F.lit("="), C.local_part("AssignedUserName")), F.lit(""))
    seen = (
        categorized.where(F.col("is_critical") == 1)
        .groupBy(key.alias("_key"), C.year_month(C.to_date("TaskListItemCreated")).alias(month), F.col("CompanyName").alias("customer"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    seen = materialize(seen, "critical")
    name, department = F.lit(C.UNASSIGNED_OWNER), F.lit(C.UNASSIGNED_DEPARTMENT)
    links = (
        enriched.where(F.col("username").isNotNull())
        .groupBy(
            F.concat(F.lit("="), "username").alias("_key"),
            F.coalesce("EMP_SORT_NAME", name).alias("owner_name"),
            F.coalesce("department_standardized", department).alias("owner_department"),
        )
        .agg(F.count(F.lit(1)).alias("_employees"))
    )
    unmatched = seen.select("_key").distinct().join(links, "_key", "left_anti")
    links = links.unionByName(
        unmatched.select("_key", name.alias("owner_name"), department.alias("owner_department"), F.lit(1).cast("long").alias("_employees"))
    )
    counts = (
        links.join(seen.groupBy("_key", month).agg(F.sum("_rows").alias("_rows")), "_key")
        .groupBy(*owner, month)
        .agg(F.sum(F.col("_rows") * F.col("_employees")).alias("critical_count"))
    )
    found = counts.join(customers_per_owner(seen, links, owner, [month]), [*owner, month], "left")
    return found.select(*owner, month, "critical_count", F.coalesce("distinct_customers", F.lit(0).cast("long")).alias("distinct_customers"))


def backlog_share(with_owners: DataFrame) -> DataFrame:
    """Critical percentage per department and its share of all and of all
    critical rows, rounded to one decimal."""
    per = with_owners.groupBy("owner_department").agg(
        F.count(F.lit(1)).alias("total_complaints"),
        F.sum("is_critical").cast("bigint").alias("critical_count"),
    )
    everything = Window.partitionBy()
    all_rows = F.sum("total_complaints").over(everything)
    all_crit = F.sum("critical_count").over(everything)
    return per.select(
        "owner_department",
        "total_complaints",
        "critical_count",
        C.round1(F.col("critical_count") * 100.0 / F.col("total_complaints")).alias("critical_pct"),
        C.round1(F.col("total_complaints") * 100.0 / all_rows).alias("share_of_all_pct"),
        C.round1(
            F.when(all_crit > 0, F.col("critical_count") * 100.0 / all_crit)
        ).alias("share_of_critical_pct"),
    )


def monthly_trend(with_owners: DataFrame) -> DataFrame:
    """Rows, distinct customers, critical rows and rounded mean age per
    (creation month, department). Needs ``created_year_month``."""
    return with_owners.groupBy("created_year_month", "owner_department").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_distinct("customer").alias("unique_customers"),
        F.sum("is_critical").cast("bigint").alias("critical_count"),
        C.round1(F.avg("days_open")).alias("avg_days_open"),
    )


def stale_updates(with_owners: DataFrame, as_of=C.DEFAULT_AS_OF, stale_days: int = 30) -> DataFrame:
    """Rows with no update for more than ``stale_days`` days, or none at all,
    per department. Needs ``LastUpdateDateTime``; later updates are not stale."""
    idle = C.days_between(C.to_date("LastUpdateDateTime"), C.date_lit(as_of))
    stale = idle > stale_days
    return with_owners.groupBy("owner_department").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(stale).alias("stale"),
        F.count_if(F.col("LastUpdateDateTime").isNull()).alias("no_update"),
        F.count_if(stale & (F.col("is_critical") == 1)).alias("stale_critical"),
    )


def missing_created_date(with_owners: DataFrame) -> DataFrame:
    """Rows without a creation time per department (labelled Critical, flag 0)."""
    return (
        with_owners.where(F.col("days_open").isNull())
        .groupBy("owner_department")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("complaint_id").alias("distinct_complaints"),
            F.count_distinct("customer").alias("distinct_customers"),
        )
    )


def top_customers_per_department(with_owners: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customers with most rows in each department, ranked without
    ties (customer name breaks them, NULL last). The rank filter is planned
    as a WindowGroupLimit, so each task keeps only k rows per department
    before the shuffle."""
    per = with_owners.groupBy("owner_department", "customer").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.sum("is_critical").cast("bigint").alias("critical_count"),
    )
    w = Window.partitionBy("owner_department").orderBy(
        F.col("complaints").desc(), F.col("customer").asc_nulls_last()
    )
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("owner_department", "rank", "customer", "complaints", "critical_count")
    )


def strict_vs_lenient(strict: DataFrame, lenient: DataFrame) -> DataFrame:
    """Rows and critical rows per department under two owner-matching rules."""

    def per(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy("owner_department").agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"),
            F.sum("is_critical").cast("bigint").alias(f"{tag}_critical"),
        )

    both = join_keys(per(strict, "strict"), per(lenient, "lenient"), ["owner_department"], "full")
    z = F.lit(0).cast("bigint")
    return both.select(
        "owner_department",
        F.coalesce("strict_rows", z).alias("strict_rows"),
        F.coalesce("lenient_rows", z).alias("lenient_rows"),
        F.coalesce("strict_critical", z).alias("strict_critical"),
        F.coalesce("lenient_critical", z).alias("lenient_critical"),
    )


def owner_workload(categorized: DataFrame, enriched: DataFrame) -> DataFrame:
    """Load per matched employee id over its (complaint, employee) pairs."""
    seen = (
        categorized.where(F.col("AssignedUserName").isNotNull())
        .groupBy(C.local_part("AssignedUserName").alias("_key"), F.col("CompanyName").alias("customer"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum("is_critical").alias("_critical"),
            F.sum("days_open").alias("_days"),
            F.count("days_open").alias("_aged"),
        )
    )
    seen = materialize(seen, "workload")
    links = (
        enriched.where(F.col("username").isNotNull())
        .groupBy(F.col("username").alias("_key"), "EMP_ID")
        .agg(
            F.count(F.lit(1)).alias("_employees"),
            F.min("EMP_SORT_NAME").alias("_name"),
            F.min("department_standardized").alias("_department"),
        )
    )
    measures = ["_rows", "_critical", "_days", "_aged"]
    per_key = seen.groupBy("_key").agg(*[F.sum(m).alias(m) for m in measures])
    rows, critical, days, aged = (F.sum(F.col(m) * F.col("_employees")) for m in measures)
    totals = links.join(per_key, "_key").groupBy("EMP_ID").agg(
        F.coalesce(F.min("_name"), F.lit(C.UNASSIGNED_OWNER)).alias("owner_name"),
        F.coalesce(F.min("_department"), F.lit(C.UNASSIGNED_DEPARTMENT)).alias("owner_department"),
        rows.alias("complaints"),
        critical.alias("critical_count"),
        F.when(aged > 0, days / aged).alias("avg_days_open"),
    )
    served = customers_per_owner(seen, links.select("_key", "EMP_ID"), ["EMP_ID"], [])
    return join_keys(totals, served, ["EMP_ID"], "left").withColumn(
        "distinct_customers", F.coalesce("distinct_customers", F.lit(0).cast("long"))
    )


def approx_distinct_customers(with_owners: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct customers per
    department; memory per group is fixed by ``rsd``, not by the data."""
    return with_owners.groupBy("owner_department").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer", rsd).alias("unique_customers_estimate"),
    )


def approx_age_quantiles(with_owners: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of days_open per department, with
    rank error at most n / accuracy (a bounded-size sketch per group)."""
    q = F.percentile_approx("days_open", [0.5, 0.9, 0.99], accuracy)
    return (
        with_owners.where(F.col("days_open").isNotNull())
        .groupBy("owner_department")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "owner_department",
            "rows",
            F.col("_q")[0].alias("p50_days"),
            F.col("_q")[1].alias("p90_days"),
            F.col("_q")[2].alias("p99_days"),
        )
    )
