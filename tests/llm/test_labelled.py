"""Which texts a classifier learns from."""

from pyspark.sql import functions as F

from railtally.llm.labelled import labelled_texts, probably_labelled


def test_texts_without_a_label_drop_out_before_the_join(spark):
    documents = spark.range(-3000, 3000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    labels = spark.range(-3000, 3000, 10).select(F.col("id").alias("doc_id"), F.lit(1).alias("toxic"))
    labels = labels.unionByName(labels)
    left = [r.doc_id for r in probably_labelled(documents, labels).collect()]
    assert set(range(-3000, 3000, 10)) <= set(left)
    assert len(left) == len(set(left)) < 650
    assert sorted(r.doc_id for r in labelled_texts(documents, labels, "toxic").collect()) == list(range(-3000, 3000, 10))
