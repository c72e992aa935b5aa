"""Passages that repeat an earlier document, found by seed and extend.

Seeds are winnowed anchors: of the four-word runs inside any thirteen consecutive
words, the one with the smallest hash. Equal passages choose equal anchors, so
joining documents on anchors finds every place where a repeat can be, from about
one row for every six words. Seeds that documents share are then extended both
ways, one word at a time, over the thirteen-word windows around them; windows that
also start in an earlier document join up to the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from railtally.llm.steps import Steps
from railtally.llm.words import IS_SPACE, Spans, TextBlock, signed, text_blocks

WINDOW_WORDS = 13
ANCHOR_WORDS = 4
_RUNS = WINDOW_WORDS - ANCHOR_WORDS + 1


def _windows(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, Spans, np.ndarray]:
    """Each window's text and first word, the first word of its anchor, and the hashes to name both."""
    words = Spans(block.word_hashes())
    starts = np.arange(max(len(block.starts) - ANCHOR_WORDS + 1, 0))
    runs = words.hash(starts, starts + ANCHOR_WORDS)
    owner, first = block.windows(WINDOW_WORDS)
    ranks = runs & ~np.uint64(15)
    best = ranks[first]
    for k in range(1, _RUNS):
        np.minimum(best, ranks[first + k] | np.uint64(k), out=best)
    return owner, first, first + (best & np.uint64(15)).astype(np.int64), words, runs


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            owner, _, anchor, _, runs = _windows(block)
            new = np.ones(len(anchor), bool)
            new[1:] = anchor[1:] != anchor[:-1]
            owner, anchor = owner[new], anchor[new]
            yield pa.RecordBatch.from_arrays(
                [signed(runs[anchor]), batch.column(0).take(pa.array(owner + block.first_row)),
                 pa.array((anchor - block.first_word[owner]).astype(np.int32))], ["anchor", "doc_id", "at"])


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows around shared anchors."""
    for batch in batches:
        seeds = batch.column(2)
        ends = np.asarray(seeds.offsets)
        places = np.asarray(seeds.values)
        for block in text_blocks(batch.column(1)):
            owner, first, anchor, words, _ = _windows(block)
            a, b = ends[block.first_row], ends[block.first_row + block.rows]
            counts = np.diff(ends[block.first_row:block.first_row + block.rows + 1])
            shared = np.zeros(len(block.starts) + 1, bool)
            # Seeds of another text of the same doc_id may lie beyond this one; within it they do no harm.
            at = places[a:b]
            within = at < np.repeat(block.n_words, counts)
            shared[(at + np.repeat(block.first_word[:-1], counts))[within]] = True
            hit = shared[anchor]
            owner, first = owner[hit], first[hit]
            texts = np.array([crc32(block.data[x:y]) for x, y in zip(block.offsets[:-1], block.offsets[1:])], np.int64)
            yield pa.RecordBatch.from_arrays(
                [signed(words.hash(first, first + WINDOW_WORDS)), batch.column(0).take(pa.array(owner + block.first_row)),
                 pa.array(texts[owner]), pa.array((first - block.first_word[owner]).astype(np.int32))],
                ["passage", "doc_id", "text_crc32", "at"])


def repeated_windows(spark: SparkSession, documents: DataFrame, steps: Steps) -> DataFrame:
    """(doc_id, text_crc32, starts): the first word of each thirteen-word window that an earlier document holds too."""
    docs = documents.select("doc_id", "text")
    anchors = docs.mapInArrow(_anchors, "anchor bigint, doc_id bigint, at int")
    # Stored first: a join of two plain tables is one whose large keys Spark splits.
    in_several = steps.store(anchors.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                             .where("least < most").select("anchor"))
    seeds = steps.store(anchors.join(in_several, "anchor").groupBy("doc_id").agg(F.collect_list("at").alias("seeds")))
    windows = steps.store(docs.join(seeds, "doc_id").select("doc_id", "text", "seeds")
                          .mapInArrow(_extend, "passage bigint, doc_id bigint, text_crc32 bigint, at int"))
    earliest = steps.store(windows.groupBy("passage").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                           .where("least < most").select("passage", "least"))
    return steps.store(windows.join(earliest, "passage").where("doc_id > least")
                       .groupBy("doc_id", "text_crc32").agg(F.collect_set("at").alias("starts")))


def cut_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """The text without these word spans, all else as it is.

    Of the white space on both sides of a span one side stays: the one with more line
    breaks, or the outer one at either end of the text. Without words, nothing stays.
    """
    data = np.frombuffer(text, np.uint8)
    words = TextBlock(0, data, np.array([0, len(data)]), IS_SPACE)
    n_words, parts, at = len(words.starts), [], 0
    for span in spans:
        first, last = span["start"], span["end"]
        before = int(words.ends[first - 1]) if first else 0
        begin, end = int(words.starts[first]), int(words.ends[last - 1])
        after = int(words.starts[last]) if last < n_words else len(text)
        if first == 0 and last == n_words:
            return b""
        if first and (last == n_words or text.count(b"\n", end, after) > text.count(b"\n", before, begin)):
            parts.append(text[at:before])
            at = end
        else:
            parts.append(text[at:begin])
            at = after
    return b"".join([*parts, text[at:]])


def _cut(batches: Iterator[pa.RecordBatch], joined: bool) -> Iterator[pa.RecordBatch]:
    """Texts without the words that repeated windows cover."""
    for batch in batches:
        rows = []
        for text, starts in zip(batch.column(1), batch.column(2)):
            whole = (text.as_py() or "").encode()
            words = whole.split()
            n_words, spans = len(words), []
            if starts.is_valid:
                covered = np.zeros(n_words + 1, np.int64)
                at = np.asarray(starts.values)
                np.add.at(covered, at, 1)
                np.add.at(covered, at + WINDOW_WORDS, -1)
                repeated = np.cumsum(covered[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]])))
                spans = [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]
                words = [words[k] for k in np.flatnonzero(~repeated)]
            kept = b" ".join(words) if joined else cut_spans(whole, spans) if spans else whole
            rows.append((n_words, n_words - len(words), spans, kept.decode(), crc32(whole)))
        columns = list(zip(*rows)) if rows else [[], [], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
             pa.array(columns[3], pa.string()), pa.array(columns[4], pa.int64())],
            ["doc_id", "n_words", "n_removed", "repeats", "kept_text", "text_crc32"])


def without_repeats(spark: SparkSession, documents: DataFrame, joined: bool = True) -> DataFrame:
    """Each document without the passages of thirteen words or more that repeat an earlier one.

    Returns doc_id, n_words, n_removed, ``repeats`` (maximal repeated spans, as
    word positions, ends excluded) and ``kept_text``, the other words joined by
    one space or, if not ``joined``, with the white space they have in the text. ``text_crc32``
    tells which text a row is of, where a doc_id has several. Earlier means a smaller doc_id; windows are judged on the texts as
    given, not on what is left of them. A null or empty text has no words. Other
    columns are ignored.
    """
    steps = Steps(spark, "repeated-passages")
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    starts = repeated_windows(spark, docs, steps)
    return docs.withColumn("text_crc32", F.crc32("text")).join(starts, ["doc_id", "text_crc32"], "left").select("doc_id", "text", "starts").mapInArrow(
        partial(_cut, joined=joined), "doc_id bigint, n_words bigint, n_removed bigint, "
              "repeats array<struct<start: int, end: int>>, kept_text string, text_crc32 bigint")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of the stored documents without repeats, as a digest."""
    cut = without_repeats(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
