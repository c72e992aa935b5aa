"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept, written as Parquet in between.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from railtally.llm.contamination import contamination
from railtally.llm.near_duplicates import near_duplicates
from railtally.llm.packing import packed_sequences
from railtally.llm.repeated_passages import without_repeats
from railtally.llm.steps import Steps
from railtally.llm.toxicity import toxicity


def _columns(docs: DataFrame) -> list[str]:
    """All columns by name, also names with dots."""
    return [f"`{name}`" for name in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; it learns from all labels."""
    judged = toxicity(spark, docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.join(judged.where("rejected").select("doc_id"), "doc_id", "left_anti").select(_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one of smallest doc_id."""
    groups = near_duplicates(spark, docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(_columns(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that repeat an earlier one.

    Texts without a repeat stay as they are; the others lose the repeated words alone and
    keep their lines and indentation, with n_chars brought up to date. Documents of which nothing is left go.
    Rows that occur several times stay as many as they were.
    """
    cut = (without_repeats(spark, docs, joined=False).where("n_removed > 0")
           .groupBy("doc_id", "text_crc32").agg(F.min("kept_text").alias("kept_text")).alias("cut"))
    rest = F.col("cut.kept_text")
    columns = {name: F.col(f"docs.`{name}`") for name in docs.columns}
    columns["text"] = F.coalesce(rest, columns["text"])
    if "n_chars" in columns:
        columns["n_chars"] = F.when(rest.isNull(), columns["n_chars"]).otherwise(
            F.char_length(rest)).cast(docs.schema["n_chars"].dataType)
    return (docs.alias("docs")
            .join(cut, (F.col("docs.doc_id") == F.col("cut.doc_id")) & (F.crc32("docs.text") == F.col("cut.text_crc32")), "left")
            .where(rest.isNull() | (rest != "")).select(*(column.alias(name) for name, column in columns.items())))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contamination(spark, docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(_columns(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each remaining document lies in the training sequences."""
    return packed_sequences(spark, docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied in order to the stored documents."""
    steps = Steps(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = steps.store(stage(spark, docs, data_dir))
    return docs
