"""The corpus pipeline over stored tables: each stage's decision takes effect."""

import os

from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_documents_below_the_limit_by_five_word_runs_stay(spark, sf0001):
    # Invented words; four scattered edits leave a similarity of 0.81 by runs of four words and 0.76 by runs of five.
    words = [f"w{k}" for k in range(154)]
    edited = [f"x{k}" if k in (30, 60, 90, 120) else word for k, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id bigint, text string")
    assert pipeline.drop_near_duplicates(spark, docs, sf0001).count() == 2


def test_cut_texts_keep_their_lines(spark, sf0001):
    passage = " ".join(f"w{k}" for k in range(13))
    texts = {1: passage, 2: f"Title\n\n  - one\n  - two {passage}\n\n\tcode  here\n", 3: f"{passage}\n\nEnd\n", 4: f"  A\n\n  {passage} b\n{passage}\n",
             5: f" {passage}\n", 6: "a  b\n"}
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in texts.items()], "doc_id bigint, text string, n_chars int")
    kept = {1: passage, 2: "Title\n\n  - one\n  - two\n\n\tcode  here\n", 3: "End\n", 4: "  A\n\n  b\n", 6: "a  b\n"}
    assert {tuple(r) for r in pipeline.cut_repeats(spark, docs, sf0001).collect()} == {(k, t, len(t)) for k, t in kept.items()}


def test_repeated_rows_stay_as_many(spark, sf0001):
    passage = " ".join(f"w{k}" for k in range(13))
    rows = [(1, passage), (2, f"a {passage}"), (2, f"a {passage}"), (2, "other"), (None, "b"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("a.b", F.lit(1))
    kept = pipeline.cut_repeats(spark, docs, sf0001)
    assert kept.columns == docs.columns
    assert sorted(map(str, (tuple(r)[:2] for r in kept.collect()))) == sorted(map(str, [(k, (t or "").replace(f" {passage}", "") or None) for k, t in rows]))
    assert pipeline.drop_near_duplicates(spark, docs, sf0001).columns == docs.columns


def test_stages_drop_what_they_judge(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == columns and kept.dtypes == docs.dtypes, name
        docs = spark.createDataFrame(kept.toPandas(), docs.schema)
        assert 0 < docs.count() <= before, name
        before = docs.count()
    packed = pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == before
