"""Fill-in-the-middle texts against plain string slicing, and their exact restoration."""

import hashlib

from pyspark.sql import functions as F

from railtally.llm.fill_in_middle import fill_in_middle, restored

# Invented texts, odd ones among them.
TEXTS = [None, "", "a", "é", "one two\r\nthree " * 9, "ü🙂 中文 a" * 50, "holds <M> already", "<<P", "P> S> <", "x" * 200_000, "🙂" * 70_000] * 12


def by_slicing(doc_id, text, moved, suffix_first, seed):
    drawn = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(drawn[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= moved:
        return len(text), "plain", None, None, text
    first, second = sorted(h[k] % (len(text) + 1) for k in range(2))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if h[3] % 100 < suffix_first:
        return len(text), "spm", first, len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", first, len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_slicing_and_can_be_restored(spark):
    rows = [(k, text, "x", 1) for k, text in enumerate(TEXTS)]
    documents = spark.createDataFrame([*rows, *rows[4:6]], "doc_id bigint, text string, form string, n int").repartition(3)
    for options in ({}, {"moved_percent": 100, "suffix_first_percent": 50, "seed": 7}):
        got = fill_in_middle(spark, documents, **options).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
        assert sorted(r.doc_id for r in got) == sorted([*range(len(TEXTS)), 4, 5])
        settings = {"moved_percent": 90, "suffix_first_percent": 20, "seed": 1} | options
        for row in got:
            text = TEXTS[row.doc_id] or ""
            assert tuple(row)[1:] == (*by_slicing(row.doc_id, text, *settings.values()), text)


def test_no_documents_and_no_id(spark):
    assert fill_in_middle(spark, spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    row = fill_in_middle(spark, spark.createDataFrame([(None, "abc")], "doc_id bigint, text string")).first()
    assert row.doc_id is None and row.n == 3
