"""Runnable jobs: each reads the exported tables below ``root`` and returns
the DataFrame of one report or table.

Every job has the signature ``(spark, root, **params)``; parameters
default to the production settings (``as_of`` 2026-07-01, the latest
scheduled run for ``run_ts``). The jobs only wire readers to operators;
the logic lives in :mod:`ticketlake.operators`.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions import columns as C
from ticketlake.operators import (
    customers,
    departments,
    directory,
    escalation,
    files,
    forecast,
    gold,
    hierarchy,
    history,
    incidents,
    intake,
    lifecycle,
    phrases,
    quality,
    silver,
    themes,
    tickets,
)
from ticketlake.plans.storage import materialize, shared_dir
from ticketlake.sources import tables as T


def complaints_categorized(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return silver.categorize_complaints(T.complaints(spark, root), as_of)


def employees_enriched(spark: SparkSession, root: str) -> DataFrame:
    return silver.enrich_employees(T.employees(spark, root))


def complaints_with_owners(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return silver.attach_owners(
        complaints_categorized(spark, root, as_of), employees_enriched(spark, root)
    )


def longest_open_complaint_per_customer(
    spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF
) -> DataFrame:
    owners = silver.first_owners(employees_enriched(spark, root))
    return silver.longest_open_per_customer(silver.attach_owners(complaints_categorized(spark, root, as_of), owners))


def complaint_time_metrics(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return silver.time_metrics(T.complaints(spark, root), as_of)


def department_bucket_summary(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return gold.department_bucket_summary(complaints_with_owners(spark, root, as_of))


def daily_complaint_trend(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return gold.daily_trend(complaint_time_metrics(spark, root, as_of), as_of)


def top_customers_by_complaints(
    spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF, n: int = 20
) -> DataFrame:
    return gold.top_customers(complaints_with_owners(spark, root, as_of), n)


def executive_dashboard(
    spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF, run_ts=None
) -> DataFrame:
    ts = T.latest_run_ts(spark, root) if run_ts is None else C.wall_clock(run_ts)
    return gold.executive_dashboard(
        spark,
        T.complaints(spark, root),
        T.employees(spark, root),
        complaints_categorized(spark, root, as_of),
        complaints_with_owners(spark, root, as_of),
        ts,
    )


def expectation_report(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return quality.report(
        [
            (complaints_categorized(spark, root, as_of), quality.categorized_rules()),
            (employees_enriched(spark, root), quality.enriched_rules()),
            (department_bucket_summary(spark, root, as_of), quality.summary_rules()),
        ]
    )


# --- owner-matched reports -------------------------------------------------


def _owners_with(spark: SparkSession, root: str, as_of, extra: dict) -> DataFrame:
    """Owner-matched rows carrying extra columns computed on the complaint row."""
    base = T.complaints(spark, root)
    for name, expr in extra.items():
        base = base.withColumn(name, expr)
    cat = silver.categorize_complaints(base, as_of, keep=list(extra))
    return silver.attach_owners(cat, employees_enriched(spark, root), keep=list(extra))


def department_bucket_rollup(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return departments.bucket_rollup(complaints_with_owners(spark, root, as_of))


def channel_mix_by_department(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    rows = _owners_with(spark, root, as_of, {"Channel": F.col("Channel")})
    return departments.channel_mix(rows)


def critical_complaints_by_owner_month(
    spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF
) -> DataFrame:
    return departments.critical_by_owner_month(complaints_categorized(spark, root, as_of), employees_enriched(spark, root))


def department_backlog_share(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return departments.backlog_share(complaints_with_owners(spark, root, as_of))


def monthly_department_trend(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    month = C.year_month(C.to_date("TaskListItemCreated"))
    return departments.monthly_trend(_owners_with(spark, root, as_of, {"created_year_month": month}))


def stale_update_report(
    spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF, stale_days: int = 30
) -> DataFrame:
    rows = _owners_with(spark, root, as_of, {"LastUpdateDateTime": F.col("LastUpdateDateTime")})
    return departments.stale_updates(rows, as_of, stale_days)


def missing_created_date_report(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return departments.missing_created_date(complaints_with_owners(spark, root, as_of))


def top_customers_per_department(
    spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF, k: int = 5
) -> DataFrame:
    return departments.top_customers_per_department(complaints_with_owners(spark, root, as_of), k)


def lenient_owner_match_comparison(
    spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF
) -> DataFrame:
    strict = complaints_with_owners(spark, root, as_of)
    cat = complaints_categorized(spark, root, as_of)
    enriched = employees_enriched(spark, root).withColumn("username", C.norm_text("username"))
    lenient = silver.attach_owners(cat, enriched, key=C.norm_text(C.local_part("AssignedUserName")))
    return departments.strict_vs_lenient(strict, lenient)


def owner_workload(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return departments.owner_workload(complaints_categorized(spark, root, as_of), employees_enriched(spark, root))


def approx_distinct_customers_by_department(
    spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF
) -> DataFrame:
    return departments.approx_distinct_customers(complaints_with_owners(spark, root, as_of))


def approx_age_quantiles_by_department(
    spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF
) -> DataFrame:
    return departments.approx_age_quantiles(complaints_with_owners(spark, root, as_of))


# --- customers ------------------------------------------------------------


def customer_department_spread(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return customers.department_spread(complaints_categorized(spark, root, as_of), employees_enriched(spark, root))


def customer_bucket_pivot(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return customers.bucket_pivot(complaints_categorized(spark, root, as_of))


def customer_complaint_span(spark: SparkSession, root: str) -> DataFrame:
    return customers.complaint_span(T.complaints(spark, root))


def customer_repeat_complaints(spark: SparkSession, root: str, window_days: int = 7) -> DataFrame:
    return customers.repeat_complaints(T.complaints(spark, root), window_days)


def customer_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return customers.name_variants(T.complaints(spark, root))


def heavy_hitter_customers(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    return customers.heavy_hitters(T.complaints(spark, root), support)


# --- intake and ageing ------------------------------------------------------


def weekday_intake_profile(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return intake.weekday_profile(complaint_time_metrics(spark, root, as_of))


def intake_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    return intake.by_hour_and_channel(T.complaints(spark, root))


def rolling_7day_intake(spark: SparkSession, root: str) -> DataFrame:
    return intake.rolling_intake(T.complaints(spark, root), 7)


def ingestion_latency(spark: SparkSession, root: str) -> DataFrame:
    return intake.ingestion_latency(T.complaints(spark, root), T.landing_files(spark, root))


def update_lag_profile(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    c = T.complaints(spark, root)
    lag = C.days_between(C.to_date("TaskListItemCreated"), C.to_date("LastUpdateDateTime"))
    rows = c.select(
        C.age_bucket(C.days_open("TaskListItemCreated", as_of)).alias("age_category"),
        lag.alias("days_to_last_update"),
    )
    return intake.update_lag_profile(rows)


def negative_update_lag(spark: SparkSession, root: str) -> DataFrame:
    return intake.negative_update_lag(T.complaints(spark, root))


def future_dated_complaints(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return intake.future_dated(T.complaints(spark, root), as_of)


def oldest_open_complaints_top_k(
    spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF, k: int = 100
) -> DataFrame:
    return intake.oldest_open_top_k(complaints_categorized(spark, root, as_of), k)


def approx_daily_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return intake.approx_daily_distinct(T.complaints(spark, root))


# --- tickets ------------------------------------------------------------------


def duplicate_complaint_ids(spark: SparkSession, root: str) -> DataFrame:
    return tickets.duplicate_ids(T.complaints(spark, root))


def _table(spark: SparkSession, table: str | None, name: str) -> str:
    """A stored table's folder: the one given, to go on with it, or a new one."""
    return table or f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def complaint_current_state_merge(spark: SparkSession, root: str, table: str | None = None, merges: int = 3) -> DataFrame:
    """Bring the table of current tickets up to date in several merges, each with what landed in its time."""
    table, complaints, landed = _table(spark, table, "tickets"), T.complaints(spark, root), T.landing_files(spark, root)
    first, last = landed.agg(F.min("landed_at"), F.max("landed_at")).first()
    for k in range(1, merges + 1) if last else ():
        tickets.merge_landed(complaints, landed, table, first + (last - first) * k / merges)
    schema = tickets.versions(complaints, landed).schema
    return tickets.current_state(tickets.read_state(spark, table, schema))


# --- directory ----------------------------------------------------------------


def employee_directory_quality(spark: SparkSession, root: str) -> DataFrame:
    return directory.directory_quality(T.employees(spark, root))


def duplicate_employee_rows(spark: SparkSession, root: str) -> DataFrame:
    return directory.duplicate_employees(T.employees(spark, root))


def department_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return directory.department_variants(T.employees(spark, root))


def ambiguous_usernames(spark: SparkSession, root: str) -> DataFrame:
    return directory.ambiguous_usernames(T.employees(spark, root), T.complaints(spark, root))


def unmatched_assignees(spark: SparkSession, root: str) -> DataFrame:
    return directory.unmatched_assignees(T.complaints(spark, root), T.employees(spark, root))


def owner_fanout_impact(spark: SparkSession, root: str) -> DataFrame:
    return directory.owner_fanout(T.complaints(spark, root), T.employees(spark, root))


def email_domain_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return directory.domain_mismatch(T.complaints(spark, root), T.employees(spark, root))


def directory_extract_changes(spark: SparkSession, root: str) -> DataFrame:
    return directory.extract_changes(T.employees(spark, root), T.landing_files(spark, root))


def directory_history_scd2(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    table = _table(spark, table, "directory")
    directory.merge_extracts(T.employees(spark, root), T.landing_files(spark, root), table)
    return directory.read_history(spark, table)


def owner_relabel_impact(
    spark: SparkSession,
    root: str,
    t1=datetime.datetime(2026, 6, 15, 2, 0),
    t2=datetime.datetime(2026, 6, 16, 2, 0),
) -> DataFrame:
    return directory.relabel_impact(
        T.complaints(spark, root), T.employees(spark, root), T.landing_files(spark, root), t1, t2
    )


# --- landing manifest ---------------------------------------------------------


def header_order_check(spark: SparkSession, root: str) -> DataFrame:
    return files.header_order(T.landing_files(spark, root))


def landing_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return files.schema_drift(T.landing_files(spark, root))


def appended_file_detection(spark: SparkSession, root: str) -> DataFrame:
    lines = T.complaints(spark, root).select("landing_file", "line_no").unionByName(
        T.bad_lines(spark, root).select("landing_file", "line_no")
    )
    return files.appended_files(T.landing_files(spark, root), T.refresh_runs(spark, root), lines)


# --- management hierarchy -------------------------------------------------------


def org_depth_levels(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.depth_levels(T.employees(spark, root))


def hierarchy_cycle_check(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.cycle_members(T.employees(spark, root))


def reporting_chain_rollup(spark: SparkSession, root: str) -> DataFrame:
    emps = T.employees(spark, root)
    users = (
        silver.enrich_employees(emps)
        .where(F.col("EMP_ID").isNotNull() & F.col("username").isNotNull())
        .select("EMP_ID", "username")
        .distinct()
    )
    per_key = directory.complaints_per_key(T.complaints(spark, root))
    direct = (
        users.join(per_key, users["username"] == per_key["_key"])
        .groupBy("EMP_ID")
        .agg(F.sum("_rows").alias("direct_complaints"))
    )
    return hierarchy.chain_rollup(emps, direct)


# --- run history ------------------------------------------------------------------


def _history_inputs(spark: SparkSession, root: str):
    return T.complaints(spark, root), T.landing_files(spark, root), T.refresh_runs(spark, root)


def backlog_snapshot_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    table = _table(spark, table, "snapshots")
    c, f, r = _history_inputs(spark, root)
    history.append_snapshots(c, T.employees(spark, root), f, r, table)
    return history.read_snapshots(spark, table)


def executive_kpi_history(spark: SparkSession, root: str) -> DataFrame:
    c, f, r = _history_inputs(spark, root)
    return history.kpi_history(c, T.employees(spark, root), f, r)


def bucket_transitions_between_runs(spark: SparkSession, root: str) -> DataFrame:
    return history.bucket_transitions(*_history_inputs(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return history.late_arrivals(*_history_inputs(spark, root))


def trend_revisions_between_runs(spark: SparkSession, root: str) -> DataFrame:
    return history.trend_revisions(*_history_inputs(spark, root))


# --- status log and texts -----------------------------------------------------------


def _steps(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.status_steps(T.complaints(spark, root), T.status_changes(spark, root))


def _departments(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.ticket_departments(T.complaints(spark, root), T.employees(spark, root))


def ticket_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.ticket_lifecycle(_steps(spark, root))


def open_backlog_by_day(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return lifecycle.open_backlog(_steps(spark, root), _departments(spark, root), as_of)


def resolution_time_curve(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return lifecycle.resolution_curve(ticket_lifecycle(spark, root), _departments(spark, root), as_of)


def complaint_phrase_trends(spark: SparkSession, root: str) -> DataFrame:
    return phrases.phrase_trends(T.complaints(spark, root))


def linked_order_incidents(spark: SparkSession, root: str) -> DataFrame:
    return incidents.linked_tickets(T.complaints(spark, root))


def complaint_themes(spark: SparkSession, root: str, count: int = 45) -> DataFrame:
    return themes.themes_by_month(T.complaints(spark, root), count)


def _daily_intake(spark: SparkSession, root: str) -> DataFrame:
    aged = silver.categorize_complaints(T.complaints(spark, root))
    return forecast.daily_intake(silver.attach_owners(aged, employees_enriched(spark, root), keep=("TaskListItemCreated",)))


def daily_intake_forecast(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    return forecast.forecast_intake(_daily_intake(spark, root), as_of, days)


def _opened_tickets(spark: SparkSession, root: str) -> DataFrame:
    return escalation.opened_tickets(T.complaints(spark, root), ticket_lifecycle(spark, root), _departments(spark, root))


def complaint_escalation_risk_model(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return escalation.risk_of_open_tickets(materialize(_opened_tickets(spark, root), "tickets"), as_of)
