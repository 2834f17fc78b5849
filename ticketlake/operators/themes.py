"""What customers complain about, learned from their own words.

A complaint mentions several things, each mostly in a sentence of its own. So
sentences are grouped, not whole texts, and a complaint counts in every theme that
one of its sentences belongs to. Equal sentences are counted first, which leaves
few to learn from.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import columns as C
from ticketlake.operators.phrases import words
from ticketlake.plans.storage import materialize

WORDS_IN_NAME = 3


def sentences(complaints: DataFrame) -> DataFrame:
    """(complaint, month, words) of each sentence that has words; numbers and punctuation don't count."""
    rows = complaints.where("TaskListItemCreated is not null and ComplaintSummary is not null")
    rows = rows.withColumn("complaint", F.monotonically_increasing_id())  # before a row becomes several
    rows = rows.select("complaint", C.year_month("TaskListItemCreated").alias("month"), F.explode(F.split("ComplaintSummary", r"[.!?:;]+(?=\s|$)|\n")).alias("sentence"))
    return rows.select("complaint", "month", words("sentence").alias("words")).where(F.size("words") > 0)


def learn_themes(counted: DataFrame, themes: int, seed: int) -> DataFrame:
    """(words, theme) of each different sentence. A theme's name is the words that stand out
    in it most, in alphabetical order; groups with the same name are one theme."""
    steps = [
        CountVectorizer(inputCol="words", outputCol="counts", binary=True),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
        # splitting one group after the other leaves no two frequent sentences together, as one start for all may
        BisectingKMeans(k=themes, seed=seed, weightCol="n", distanceMeasure="cosine"),
    ]
    model = Pipeline(stages=steps).fit(counted)
    vocabulary, centers = model.stages[0].vocabulary, model.stages[-1].clusterCenters()
    names = [(k, " ".join(sorted(vocabulary[i] for i in center.argsort()[::-1][:WORDS_IN_NAME] if center[i] > 0))) for k, center in enumerate(centers)]
    named = counted.sparkSession.createDataFrame(names, "prediction int, theme string")
    return model.transform(counted).join(F.broadcast(named), "prediction").select("words", "theme")


def themes_by_month(complaints: DataFrame, themes: int = 45, seed: int = 1) -> DataFrame:
    """Per month and theme, the complaints that mention it and their share of the month's.

    Fewer different sentences than ``themes`` give fewer themes. Complaints without
    a time or any words don't count."""
    found = materialize(sentences(complaints), "sentences")
    counted = materialize(found.groupBy("words").agg(F.count("*").cast("double").alias("n")), "counted")
    themes = min(themes, counted.count())
    if themes < 2:
        learned = counted.select("words", F.array_join(F.array_sort(F.slice(F.array_distinct("words"), 1, WORDS_IN_NAME)), " ").alias("theme"))
    else:
        learned = learn_themes(counted, themes, seed)
    totals = found.groupBy("month").agg(F.count_distinct("complaint").alias("all"))
    mentioned = found.join(learned, "words").select("complaint", "month", "theme").distinct()
    counts = mentioned.groupBy("month", "theme").agg(F.count("*").alias("complaints")).join(totals, "month")
    return counts.select(F.col("month").alias("created_year_month"), "theme", "complaints", (F.col("complaints") / F.col("all")).alias("share"))
