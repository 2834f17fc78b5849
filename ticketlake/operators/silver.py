"""Silver tables: aged complaints, enriched directory, owner match, time metrics.

The functions take the bronze DataFrames (or the exported tables, which
carry the same columns) and return lazy DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import columns as C


def categorize_complaints(complaints: DataFrame, as_of=C.DEFAULT_AS_OF, keep=()) -> DataFrame:
    """Age every complaint row as of ``as_of``, bucket it and flag critical ones.

    One row per input row. ``keep`` names extra input columns to carry
    along (for reports that need, e.g., the landing file or channel).
    """
    days = C.days_open("TaskListItemCreated", as_of)
    return (
        complaints.select(
            "TaskListItemID",
            "CompanyName",
            "TaskListItemCreated",
            "AssignedUserName",
            days.alias("days_open"),
            *keep,
        )
        .withColumn("age_category", C.age_bucket("days_open"))
        .withColumn("is_critical", C.critical_flag("days_open"))
        .select(
            "TaskListItemID",
            "CompanyName",
            "TaskListItemCreated",
            "AssignedUserName",
            "days_open",
            "age_category",
            "is_critical",
            *keep,
        )
    )


def enrich_employees(employees: DataFrame, keep=()) -> DataFrame:
    """Split each address into username and domain, add a display name and
    the upper-cased (untrimmed) department. One row per directory row."""
    return employees.select(
        "EMP_ID",
        "EMP_SORT_NAME",
        "EMP_EMAIL_ADR",
        C.local_part("EMP_EMAIL_ADR").alias("username"),
        C.domain_part("EMP_EMAIL_ADR").alias("email_domain"),
        C.display_name("EMP_SORT_NAME", "EMP_CLASS_7").alias("display_name"),
        F.upper("EMP_CLASS_7").alias("department_standardized"),
        *keep,
    )


def match_directory(
    complaints: DataFrame, directory: DataFrame, how: str = "left", key=None
) -> DataFrame:
    """Pair complaint rows with directory rows by assignee username.

    ``complaints`` must have ``AssignedUserName``; ``directory`` must have
    ``username``. The key is the text before the first '@' compared
    exactly (case-sensitive, untrimmed, domain ignored); NULL matches
    nothing and '' matches every ''. ``key`` replaces that key (an
    expression over the complaint row) for other matching rules; the
    directory's ``username`` must then be prepared the same way. Shared
    usernames and repeated
    directory lines multiply rows. The join is an equi-join, so Spark
    broadcasts the directory when its measured size is under the
    broadcast threshold and otherwise shuffles both sides, with adaptive
    execution splitting a hot assignee (such as a shared mailbox).
    """
    k = C.local_part("AssignedUserName") if key is None else key
    left = complaints.withColumn("_match_key", k)
    joined = left.join(directory, left["_match_key"] == directory["username"], how)
    return joined.drop("_match_key")


def attach_owners(categorized: DataFrame, enriched: DataFrame, keep=(), key=None) -> DataFrame:
    """Attach each aged complaint to its directory owner(s).

    Unmatched complaints keep one row with owner 'Unassigned' and
    department 'UNASSIGNED'; the two defaults apply independently.
    """
    directory = enriched.select("username", "EMP_SORT_NAME", "department_standardized")
    joined = match_directory(categorized, directory, "left", key)
    owner = F.coalesce(F.col("EMP_SORT_NAME"), F.lit(C.UNASSIGNED_OWNER))
    return joined.select(
        F.col("TaskListItemID").alias("complaint_id"),
        F.col("CompanyName").alias("customer"),
        "age_category",
        "days_open",
        "is_critical",
        owner.alias("owner_name"),
        F.coalesce(F.col("department_standardized"), F.lit(C.UNASSIGNED_DEPARTMENT)).alias(
            "owner_department"
        ),
        F.concat(F.col("CompanyName"), F.lit(" - Assigned to "), owner).alias("full_description"),
        *keep,
    )


def first_owners(enriched: DataFrame) -> DataFrame:
    """One directory row per username, with the smallest owner name and no department.

    For reports that keep one owner of a complaint: complaints matched to it keep
    their number, however many employees share a username."""
    owner = F.coalesce("EMP_SORT_NAME", F.lit(C.UNASSIGNED_OWNER))
    return enriched.groupBy("username").agg(
        F.min(owner).alias("EMP_SORT_NAME"), F.lit(None).cast("string").alias("department_standardized")
    )


def longest_open_per_customer(with_owners: DataFrame) -> DataFrame:
    """Each customer's longest-open complaint row (its column is still named
    ``latest_complaint_id`` for compatibility with existing readers).

    Largest ``days_open`` first (NULL last), then smallest complaint id
    (NULL last), then smallest owner name. The row_number()==1 filter is
    planned with a partial WindowGroupLimit before the shuffle, so a hot
    customer sends at most one row per map task.
    """
    w = Window.partitionBy("customer").orderBy(
        F.col("days_open").desc_nulls_last(),
        F.col("complaint_id").asc_nulls_last(),
        F.col("owner_name").asc_nulls_last(),
    )
    return (
        with_owners.select("customer", "complaint_id", "days_open", "age_category", "owner_name")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(
            "customer",
            F.col("complaint_id").alias("latest_complaint_id"),
            F.col("days_open").alias("days_since_oldest_complaint"),
            "age_category",
            "owner_name",
        )
    )


def time_metrics(complaints: DataFrame, as_of=C.DEFAULT_AS_OF, keep=()) -> DataFrame:
    """Creation and update dates, age, update lag and calendar parts per row."""
    created = C.to_date("TaskListItemCreated")
    updated = C.to_date("LastUpdateDateTime")
    return complaints.select(
        "TaskListItemID",
        "CompanyName",
        created.alias("created_date"),
        updated.alias("last_update_date"),
        C.days_between(created, C.date_lit(as_of)).alias("days_since_created"),
        C.days_between(created, updated).alias("days_to_last_update"),
        F.year(created).alias("created_year"),
        F.month(created).alias("created_month"),
        F.dayofweek(created).alias("created_day_of_week"),
        C.year_month(created).alias("created_year_month"),
        *keep,
    )
