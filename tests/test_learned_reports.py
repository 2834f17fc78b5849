"""Themes are found again, and forecasts and risks beat plain guesses on later data."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ticketlake import jobs
from ticketlake.operators import escalation, forecast
from ticketlake.operators.themes import themes_by_month
from ticketlake.plans.storage import materialize

ROWS = "TaskListItemCreated timestamp_ntz, ComplaintSummary string"


def test_planted_themes_are_found(spark):
    """Made-up complaints, each about one or two of six things."""
    rng, planted, rows = random.Random(3), ["parcel arrived broken", "invoice total wrong", "driver was rude", "refund never paid", "website login fails", "crane blocks gate"], []
    openings = ["The", "Our", "Again the", "Customer says"]
    counts = defaultdict(Counter)
    for k in range(600):
        month, about = 1 + k % 2, rng.sample(planted, rng.choice([1, 2]))
        rows.append((dt.datetime(2026, month, 3), " ".join(f"{rng.choice(openings)} {x}{rng.choice('.!?')}" for x in about)))
        for x in about:
            counts[x][f"2026-0{month}"] += 1
    rows += [(None, "no time."), (dt.datetime(2026, 1, 1), None), (dt.datetime(2026, 1, 1), "123 ...")]
    found = defaultdict(dict)
    for r in themes_by_month(spark.createDataFrame(rows, ROWS), 12).collect():
        found[r.theme][r.created_year_month] = r.complaints
    matched = {max(planted, key=lambda x: len(set(x.split()) & set(theme.split()))): got for theme, got in found.items()}
    assert matched == counts


def test_few_complaints_make_few_themes(spark):
    one = spark.createDataFrame([(dt.datetime(2026, 1, 1), "Late again. Late AGAIN!")], ROWS)
    assert [tuple(r) for r in themes_by_month(one).collect()] == [("2026-01", "again late", 1, 1.0)]
    assert themes_by_month(one.limit(0)).count() == 0


def test_forecast_beats_last_week_again(spark, sf001):
    daily = materialize(jobs._daily_intake(spark, sf001))
    for first in (dt.date(2026, 4, 6), dt.date(2026, 5, 4), dt.date(2026, 6, 1)):
        ours, plain = (forecast.mean_error(make(daily, first), daily, first) for make in (forecast.forecast_intake, forecast.last_week_again))
        assert ours < 0.9 * plain


def test_forecast_follows_the_week(spark):
    """Ten complaints on weekdays, none at weekends."""
    days = [dt.date(2026, 1, 5) + dt.timedelta(days=k) for k in range(70)]
    daily = spark.createDataFrame([("A", d, 10) for d in days if d.weekday() < 5] + [("old", dt.date(2025, 1, 1), 5)], "owner_department string, day date, complaints long")
    got = {r.day: r for r in forecast.forecast_intake(daily, days[-1] + dt.timedelta(days=1), 14).collect()}
    assert len(got) == 14 and {r.owner_department for r in got.values()} == {"A"}
    assert all((r.expected > 8.5) if d.weekday() < 5 else (r.expected < 4.5) for d, r in got.items())
    assert all(0 <= r.low <= r.expected <= r.high for r in got.values())


def test_risk_beats_the_base_rate_on_later_tickets(spark, sf001):
    tickets = materialize(jobs._opened_tickets(spark, sf001))
    then, now = dt.date(2026, 4, 10), dt.date(2026, 7, 1)
    model = escalation.learn_risk(tickets, then)
    later = escalation.with_risk(model, escalation.labelled(tickets.where(F.col("opened_at") >= F.lit(then)), now))
    base = F.lit(escalation.labelled(tickets, then).agg(F.avg("label")).first()[0])
    loss = lambda p: F.avg(-F.col("label") * F.log(p) - (1 - F.col("label")) * F.log(1 - p))
    ours, plain = later.agg(loss(F.col("risk")), loss(base)).first()
    assert ours < 0.95 * plain
    assert BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(later) > 0.7


def test_risk_is_given_for_open_young_tickets(spark, sf001):
    rows = jobs.complaint_escalation_risk_model(spark, sf001)
    life = jobs.ticket_lifecycle(spark, sf001).select("TaskListItemID", "first_resolved_at")
    young = rows.join(life, "TaskListItemID").where("(first_resolved_at is null or first_resolved_at >= '2026-07-01') and opened_at >= '2026-05-01' and risk between 0 and 1")
    assert 0 < rows.count() == young.count()
