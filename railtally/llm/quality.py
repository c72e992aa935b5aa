"""Quality rules: base counts of each text, and a logistic regression on hashed n-grams.

The classifier reads hashed word unigrams and bigrams and hashed four-byte
n-grams. It is fitted on a bounded sample of labelled rows, calibrated on rows
kept out of the fit, and applied in Arrow batches against fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from railtally.llm.labelled import calibration, labelled_sample, logistic
from railtally.llm.words import IS_SPACE, Spans, TextBlock, text_blocks, within
from railtally.session import ship_package

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
KEEP_FROM = 0.5
# Labelled rows of each class that the classifier is fitted on, at most.
FIT_ROWS = 2000
FIT_CHARACTERS = 20_000

_BUCKETS = 1 << 18
_CHARACTERS = 4
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def base_counts(block: TextBlock) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    data, offsets = block.data, block.offsets
    characters = _per_text(~IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets)
    symbols = _per_text(_IS_SYMBOL[data], offsets)

    breaks = np.flatnonzero(data == ord("\n"))
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([offsets[1:], breaks]))
    owner = np.searchsorted(offsets, starts, "right") - 1
    # A line with a word is one that a word starts in.
    filled = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends, owner = starts[filled], ends[filled], owner[filled]
    lines = within(owner, block.bytes_hashed().hash(starts, ends))
    _, first = np.unique(lines, return_index=True)
    duplicates = np.bincount(owner, minlength=block.rows) - np.bincount(owner[first], minlength=block.rows)

    owner, first_word = block.windows(REPEAT_WORDS)
    windows = within(owner, Spans(block.word_hashes()).hash(first_word, first_word + REPEAT_WORDS))
    _, group, size = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = first_word[size[group] > 1]
    cover = np.zeros(len(block.starts) + 1, np.int64)
    cover[repeated] += 1
    cover[repeated + REPEAT_WORDS] -= 1
    repeats = _per_text(np.cumsum(cover[:-1]) > 0, block.first_word)
    return [block.n_words, characters, symbols, duplicates, repeats]


def _features(block: TextBlock) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram: where each text's n-grams begin (one more entry ends the last), and their buckets."""
    shift = np.uint64(64 - 18)
    words = block.word_hashes()
    pairs = words.copy()
    pairs[:-1] += words[1:] * np.uint64(3)
    bytes_ = block.data.astype(np.uint32)
    runs = np.zeros(len(bytes_), np.uint32)
    for k in range(_CHARACTERS):
        runs[:len(bytes_) - k] = runs[:len(bytes_) - k] * np.uint32(257) + bytes_[k:]
    return [(block.first_word, (words >> shift).astype(np.int32)),
            (block.first_word, (pairs >> shift).astype(np.int32)),
            (block.offsets, ((runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - 18)).astype(np.int32))]


def _means(weights: np.ndarray, features: list) -> np.ndarray:
    """Sum over the kinds of n-grams of the mean weight of each text's n-grams."""
    total = 0
    for table, (ends, buckets) in zip(weights, features):
        sums = np.concatenate([[0], np.cumsum(table[buckets], dtype=np.float64)])
        total = total + np.diff(sums[ends]) / np.maximum(np.diff(ends), 1)
    return total


@dataclass
class QualityModel:
    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def score(self, block: TextBlock) -> np.ndarray:
        """Probability of good quality; what the prior says for a text without words."""
        return logistic(self.scale * _means(self.weights, _features(block)) + self.shift)


def fit_quality(texts: pa.Array, labels: np.ndarray, class_weights: tuple[float, float] = (1.0, 1.0), turns: int = 60) -> QualityModel:
    """Fit on four fifths of the rows by gradient descent and calibrate on the rest."""
    weights = np.zeros((3, _BUCKETS), np.float32)
    if len(np.unique(labels)) < 2:
        return QualityModel(weights, 0.0, 30.0 if len(labels) == 0 or labels[0] else -30.0)
    fold = np.arange(len(labels)) % 5 == 4
    cost = np.where(fold, 0, np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum()))
    blocks = [(b.first_row, b.first_row + b.rows, _features(b)) for b in text_blocks(texts)]
    momentum = np.zeros_like(weights)
    for _ in range(turns):
        gradient = np.zeros_like(weights)
        for a, b, features in blocks:
            error = cost[a:b] * (labels[a:b] - logistic(_means(weights, features)))
            for k, (ends, buckets) in enumerate(features):
                n = np.diff(ends)
                gradient[k] += np.bincount(buckets, np.repeat(error / np.maximum(n, 1), n), _BUCKETS)
        momentum = 0.9 * momentum + gradient
        weights += np.float32(300) * momentum
    raw = np.concatenate([_means(weights, features) for _, _, features in blocks])
    scale, shift = calibration(raw[fold], labels[fold], np.where(labels[fold] == 1, class_weights[1], class_weights[0]))
    return QualityModel(weights, scale, shift)


def quality(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Base counts and the classifier's verdict for every text.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, score and kept. A text fails the base rules with fewer than 20 words,
    or when more than 30 % of its words lie in eight-word runs that occur twice; others
    are kept from a score of 0.5 on. ``labels`` has doc_id and quality (1 good, 0 bad,
    others unused); without both classes every text gets the verdict of the only one, or
    is kept. A null text is empty. Other columns are ignored.
    """
    ship_package(spark)
    sample = labelled_sample(documents, labels, "quality", FIT_ROWS, FIT_CHARACTERS)
    truth = sample["quality"].to_numpy()
    share = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    model = spark.sparkContext.broadcast(fit_quality(
        sample["text"].combine_chunks(), truth, tuple(share.get(k, 0) / max((truth == k).sum(), 1) for k in (0, 1))))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, block.rows), *map(pa.array, base_counts(block)),
                     pa.array(model.value.score(block))], ["doc_id", *names, "score"])

    judged = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        judge, f"doc_id bigint, {', '.join(f'{name} bigint' for name in names)}, score double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= KEEP_FROM))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for the stored documents."""
    return quality(spark, *(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels")))
