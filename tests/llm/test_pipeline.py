import os
import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, docs, sf001))
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes, name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        counts.append(kept.count())
        assert 0.6 * counts[-2] < counts[-1] < counts[-2] or name == "suffix-array dedup", name
        docs = kept
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert encoded.count() == counts[-1]
    assert encoded.join(docs, "doc_id").where("decoded_sha256 <> sha2(text, 256)").count() == 0


def test_near_copies_go_row_by_row(spark):
    rng = random.Random(5)
    a, b, c, d = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(4))
    rows = [(1, a), (2, f"{a} end"), (2, b), (None, c), (None, c), (None, f"{c} end"), (5, d), (5, d), (6, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (None, c), (5, d), (6, None)], key=str)


def test_short_benchmark_items_need_a_longer_passage(spark, tmp_path):
    items = [(1, "lion"), (2, "which animal sleeps under the old house by day"), (4, "name the sea where lions sleep"), (3, "one two three four five six seven eight nine ten eleven")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, "a lion walks"), (2, f"so {items[1][1]}? Lion!"), (3, f"count {items[3][1]} twelve"), (4, "no"), (5, None), (6, "Name the sea where lions sleep.")]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5]


def test_odd_documents_pass_through_all_stages(spark, sf001, tmp_path):
    """Made-up documents: no text, an empty, a very long and a repeated one, and columns with names that stages use."""
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(os.path.join(sf001, f"{name}.parquet"))
    rng = random.Random(8)
    long = " ".join(f"w{rng.randrange(10**6)}" for _ in range(300_000))
    rows = [(1, None, None, 1, 1), (2, "", 0, 1, 1), (3, long, len(long), 1, 1), (None, "a few words", None, 1, 1), (4, long, 5, 1, 1), (None, None, None, None, None)]
    for some in (rows, []):
        docs = spark.createDataFrame(some, "doc_id long, text string, n_chars long, row int, kept int")
        docs.write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
        got = {(r.doc_id, r.n_tokens > 0) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
        assert got == ({(1, False), (2, False), (3, True), (None, True), (None, False)} if some else set())
