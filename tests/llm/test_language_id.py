import os

from pyspark.sql import functions as F

from ticketlake.llm.language_id import identify, learn


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = F.col("doc_id") % 4 == 0
    found = identify(docs.where(held_out), learn(docs.where(~held_out))).join(docs, "doc_id")
    right, of = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert of > 200 and right >= 0.95 * of


def test_odd_rows(spark):
    known = [(1, "the cat and the dog", "en"), (2, "el gato y el perro", "es"), (3, None, "en"), (4, "the", None)]
    model = learn(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    odd = [(1, None), (2, ""), (3, "12 ... 7"), (None, "the dog"), (5, "the dog"), (5, "el perro " * 50_000), (6, "漢")]
    rows = identify(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in rows][:6] == ["und", "und", "und", "en", "en", "es"]
    assert all(0 <= r.score <= 1 for r in rows)
    nothing = learn(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in identify(spark.createDataFrame(odd, "doc_id long, text string"), nothing).collect()} == {"und"}
