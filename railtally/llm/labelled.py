"""Labelled texts, all or a bounded sample of them, and the calibration of classifier scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


# Ids are marked in this many groups of 64 bits at most, which any executor can hold.
_MARK_GROUPS = 1 << 20


def probably_labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents whose doc_id is in ``labels``, and few others.

    Each labelled id sets one bit, chosen by its hash, in a table of bounded size. That table
    goes to the documents, so texts without a label need not be shuffled to find that out.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(64 * _MARK_GROUPS))
    marks = (labels.select(F.shiftright(slot, 6).alias("mark_group"), (slot % 64).cast("int").alias("bit"))
             .groupBy("mark_group").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks")))
    return (documents.withColumn("mark_group", F.shiftright(slot, 6)).join(F.broadcast(marks), "mark_group")
            .where(F.getbit("marks", (slot % 64).cast("int")) == 1).select(documents.columns))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Every whole text with a label of 0 or 1: doc_id, text (null: empty), lang (null if there is none) and ``label``."""
    labels = (labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("int").alias(label))
              .where(F.col(label).isin(0, 1)).distinct())
    language = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None).cast("string")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                             language.alias("lang"))
    return probably_labelled(texts, labels).join(labels, "doc_id")


def labelled_rows(documents: DataFrame, labels: DataFrame, label: str, rows: int, max_characters: int) -> DataFrame:
    """Up to ``rows`` texts of each class: doc_id, text, lang (if there is one), ``label`` and ``order``.

    The rows of lowest hash are taken, in that order, so the sample does not depend on how
    the tables are stored, and every n-th row of it is a fair sample too. Longer texts than ``max_characters`` are left out of the sample, which
    bounds what a fit gets; they are scored whole like all others.
    """
    labels = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("int").alias(label))
    order = F.xxhash64("doc_id")
    chosen = None
    for value in (0, 1):
        part = labels.where(F.col(label) == value).dropDuplicates(["doc_id"]).orderBy(order, "doc_id").limit(rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    columns = ["doc_id", "text", *(["lang"] if "lang" in documents.columns else [])]
    # At most twice ``rows`` short rows, so this side fits any executor.
    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), *columns[1:])
            .where(F.length("text") <= max_characters).join(F.broadcast(chosen), "doc_id").withColumn("order", order))


def in_order(sample: pa.Table) -> pa.Table:
    return sample.sort_by([("order", "ascending"), ("doc_id", "ascending")])


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, max_characters: int) -> pa.Table:
    """The rows above in their order, on the driver."""
    return in_order(labelled_rows(documents, labels, label, rows, max_characters).toArrow())


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibration(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Scale and shift after which the logistic of a raw score is a probability (Platt's smoothed targets)."""
    positive, negative = weights[labels == 1].sum(), weights[labels == 0].sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    scale, shift = 1.0, 0.0
    x = np.column_stack([scores, np.ones(len(scores))])
    for _ in range(50):
        p = logistic(x @ [scale, shift])
        gradient = x.T @ (weights * (p - target)) + [1e-3 * (scale - 1), 0]
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        step *= min(1.0, 2 / max(np.abs(step).max(), 1e-12))
        scale, shift = scale - step[0], shift - step[1]
    return float(scale), float(shift)
