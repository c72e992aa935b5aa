"""Groups of near-duplicate documents, found by min-max hashing.

Each document is the set of its shingles, runs of a few words. Every hash function gives two
signature values, the smallest and the largest hashed shingle, so a signature
costs half the hash evaluations; both are unbiased for the Jaccard similarity.
Signatures are cut into bands, and documents that agree on a band are candidates.
Every candidate link is then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from railtally.llm.components import components
from railtally.llm.steps import Steps
from railtally.llm.words import Spans, TextBlock, mix, signed, text_blocks, within

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# 64 hash functions give 128 values: 32 bands of 4. A pair at similarity 0.8
# misses every band with probability (1 - 0.8 ** 4) ** 32, about 5 in 10 ** 8.
HASH_FUNCTIONS = 64
BAND_VALUES = 4
# Documents whose shingle sets one task indexes at a time.
PART_DOCUMENTS = 1000
FILTER_BITS = 1 << 24

_SEEDS = mix(np.arange(1, 2 * HASH_FUNCTIONS + 1, dtype=np.uint64)).astype(np.uint32)


def shingle_sets(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, letters A-Z lower-cased: (text index in the block, hash), by text."""
    hashes = block.word_hashes(lower=True)
    owner, first = block.windows(size)
    last = first + size
    short = np.flatnonzero((block.n_words > 0) & (block.n_words < size))
    owner = np.concatenate([owner, short])
    first = np.concatenate([first, block.first_word[short]])
    last = np.concatenate([last, block.first_word[short + 1]])
    shingles = Spans(hashes).hash(first, last)
    _, kept = np.unique(within(owner, shingles), return_index=True)
    kept = kept[np.argsort(owner[kept], kind="stable")]
    return owner[kept], shingles[kept]


def _bands(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Band keys, one row for each text; ``begins`` has its first shingle."""
    values = np.empty((len(begins), 2 * HASH_FUNCTIONS), np.uint64)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(HASH_FUNCTIONS):
        hashed = (short ^ _SEEDS[2 * k]) * (_SEEDS[2 * k + 1] | np.uint32(1))
        values[:, k] = np.minimum.reduceat(hashed, begins)
        values[:, HASH_FUNCTIONS + k] = np.maximum.reduceat(hashed, begins)
    keys = np.zeros((len(begins), values.shape[1] // BAND_VALUES), np.uint64)
    keys += np.arange(keys.shape[1], dtype=np.uint64)
    for k in range(BAND_VALUES):
        keys = mix(keys + values[:, k::BAND_VALUES])
    return keys


def _sketch(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for block in text_blocks(batch.column(1)):
            owner, shingles = shingle_sets(block, shingle_words)
            counts = np.bincount(owner, minlength=block.rows)
            begins = (np.cumsum(counts) - counts)[counts > 0]
            sums = np.zeros((2, block.rows), np.uint64)
            bands = np.zeros((block.rows, 2 * HASH_FUNCTIONS // BAND_VALUES), np.uint64)
            if len(begins):
                sums[0, counts > 0] = np.add.reduceat(shingles, begins)
                sums[1, counts > 0] = np.add.reduceat(mix(shingles), begins)
                bands[counts > 0] = _bands(shingles, begins)
            width = np.where(counts > 0, bands.shape[1], 0)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(width)]).astype(np.int32)), signed(bands[counts > 0].ravel()))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(block.first_row, block.rows), pa.array(counts), signed(sums[0]), signed(sums[1]), lists],
                ["doc_id", "n_shingles", "set_sum", "set_mixed_sum", "bands"])


def _sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            owner, shingles = shingle_sets(block, shingle_words)
            ends = np.searchsorted(owner, np.arange(block.rows + 1))
            packed = [np.sort(shingles[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first_row, block.rows), pa.array(packed, pa.binary())],
                ["doc_id", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for one, other in zip(batch.column(2), batch.column(3)):
            a = np.frombuffer(one.as_buffer(), np.uint64)
            b = np.frombuffer(other.as_buffer(), np.uint64)
            both = np.concatenate([a, b])
            both.sort(kind="stable")
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            kept.append(100 * common >= SIMILARITY_PERCENT * (len(both) - common))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["high", "low"]).filter(pa.array(kept, pa.bool_()))


class _Members:
    """The shingle sets of some documents, indexed by shingle."""

    def __init__(self, rows: list[tuple[int, int, np.ndarray]]):
        ids, groups, sets = zip(*rows)
        self._ids, self._groups = np.array(ids, np.int64), np.array(groups, np.int64)
        self._sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self._shingles, self._owners = shingles[order], np.repeat(np.arange(len(sets)), self._sizes)[order]

    def similar(self, group: int, shingles: np.ndarray) -> np.ndarray:
        """Members of other groups that are similar enough to this set."""
        begins = np.searchsorted(self._shingles, shingles)
        counts = np.searchsorted(self._shingles, shingles, "right") - begins
        hits = np.arange(counts.sum()) + np.repeat(begins - (np.cumsum(counts) - counts), counts)
        common = np.bincount(self._owners[hits], minlength=len(self._ids))
        enough = 100 * common >= SIMILARITY_PERCENT * (len(shingles) + self._sizes - common)
        return self._ids[enough & (self._groups != group)]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each part's probes to its members, which come first."""
    part, rows, members = None, [], None
    for batch in batches:
        highs, lows = [], []
        keys = zip(*(batch.column(name).to_pylist() for name in ("main", "part", "probe", "doc_id", "component_id")))
        for (main, number, probe, doc_id, group), packed in zip(keys, batch.column("shingles")):
            if (main, number) != part:
                part, rows, members = (main, number), [], None
            shingles = np.frombuffer(packed.as_buffer(), np.uint64)
            if not probe:
                rows.append((doc_id, group, shingles.copy()))
            elif rows:
                members = members or _Members(rows)
                for other in members.similar(group, shingles).tolist():
                    highs.append(max(doc_id, other))
                    lows.append(min(doc_id, other))
        yield pa.RecordBatch.from_arrays([pa.array(highs, pa.int64()), pa.array(lows, pa.int64())], ["high", "low"])


def _stored_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int, steps: Steps) -> DataFrame:
    """Shingle sets of the wanted documents.

    A bitmap of hashed ids, 2 MB of bits whatever the input, is broadcast first and keeps
    nearly all other texts out of the shuffle; the join then decides exactly.
    """
    def slot(part: str):
        return F.expr(f"pmod(xxhash64(doc_id), {FILTER_BITS}) {part}")

    wanted = steps.store(wanted.distinct())
    bitmap = wanted.groupBy(slot("div 64").alias("word")).agg(F.expr(
        f"bit_or(shiftleft(1L, cast(pmod(xxhash64(doc_id), {FILTER_BITS}) % 64 as int)))").alias("bits"))
    likely = (docs.join(F.broadcast(bitmap), slot("div 64") == F.col("word"))
              .where(F.expr(f"getbit(bits, cast(pmod(xxhash64(doc_id), {FILTER_BITS}) % 64 as int)) = 1"))
              .select("doc_id", "text"))
    return steps.store(likely.join(wanted, "doc_id", "left_semi").mapInArrow(
        partial(_sets, shingle_words=shingle_words), "doc_id bigint, shingles binary"))


def _links_across(sets: DataFrame, candidates: DataFrame, steps: Steps) -> DataFrame:
    """Links between different components among documents that share a bucket with the component ``main``.

    Documents outside a main component are compared with all candidates around it, dealt
    out in parts of about ``PART_DOCUMENTS``. A set travels once for each part, not once
    for each pair, and only links come out.
    """
    candidates = steps.store(candidates.select("main", "doc_id", "component_id").distinct())
    parts = steps.store(candidates.groupBy("main").agg(F.ceil(F.count("*") / PART_DOCUMENTS).cast("int").alias("parts")))
    rows = candidates.join(parts, "main").join(sets, "doc_id")
    columns = ["main", "part", "probe", "doc_id", "component_id", "shingles"]
    members = rows.withColumns({"part": F.pmod(F.xxhash64("doc_id"), "parts").cast("int"), "probe": F.lit(False)})
    probes = (rows.where("component_id != main").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("probe", F.lit(True)))
    return steps.store(members.select(columns).unionByName(probes.select(columns))
                       .repartition("main", "part").sortWithinPartitions("main", "part", "probe")
                       .mapInArrow(_compare, "high bigint, low bigint"))


def _links(sets: DataFrame, pairs: DataFrame, steps: Steps) -> DataFrame:
    """The candidate pairs (high, low) that are similar enough on their full shingle sets."""
    return steps.store(
        pairs.join(sets.select(F.col("doc_id").alias("low"), F.col("shingles").alias("low_set")), "low")
        .join(sets.select(F.col("doc_id").alias("high"), F.col("shingles").alias("high_set")), "high")
        .select("high", "low", "high_set", "low_set")
        .mapInArrow(_confirm, "high bigint, low bigint"))


def _pair(one, other) -> list:
    return [F.greatest(one, other).alias("high"), F.least(one, other).alias("low")]


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's group: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of distinct shingles of ``shingle_words`` words have a
    Jaccard similarity of 0.8 or more; ``component_id`` is the smallest doc_id
    that links lead to, and that document alone is ``kept``. A text with fewer
    words is one shingle; a null text or one without words is in no group but
    its own. Equal sets are one class, compared once. Other columns are ignored.

    Links are confirmed in two passes. The first compares each class with the
    smallest and the largest of each band bucket, which joins nearly all copies.
    The second compares whatever shares a bucket and is still in different groups,
    so no link that a band shows is left out and yet pairs are never listed.
    """
    steps = Steps(spark, "near-duplicates")
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = steps.store(docs.mapInArrow(
        partial(_sketch, shingle_words=shingle_words), "doc_id bigint, n_shingles bigint, set_sum bigint, set_mixed_sum bigint, bands array<bigint>"))
    one_set = ["set_sum", "set_mixed_sum", "n_shingles"]
    classes = steps.store(sketches.where("n_shingles > 0").groupBy(*one_set).agg(F.min("doc_id").alias("class_id")))
    buckets = (sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
               .select("doc_id", F.explode("bands").alias("bucket")))
    # Stored first: a join of two plain tables is one whose large keys Spark splits.
    ends = steps.store(buckets.groupBy("bucket").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                       .where("least < most"))
    buckets = steps.store(buckets.join(ends, "bucket"))

    with_ends = buckets.select("doc_id", F.explode(F.array("least", "most")).alias("end")).where("doc_id != end")
    pairs = steps.store(with_ends.select(*_pair("doc_id", "end")).distinct())
    # Every document of a shared bucket is in a pair, so these sets serve both passes.
    sets = _stored_sets(docs, pairs.select(F.explode(F.array("high", "low")).alias("doc_id")), shingle_words, steps)
    links = _links(sets, pairs, steps)
    groups = components(links, steps)

    member = steps.store(buckets.select("bucket", "doc_id").join(groups, "doc_id", "left")
                         .withColumn("component_id", F.coalesce("component_id", "doc_id")))
    split = steps.store(member.groupBy("bucket").agg(
        F.min("component_id").alias("main"), F.max("component_id").alias("other")).where("main < other").select("bucket", "main"))
    more = _links_across(sets, member.join(split, "bucket"), steps)
    if not more.isEmpty():
        groups = components(links.unionByName(more), steps)

    class_groups = classes.join(groups, F.col("class_id") == F.col("doc_id"), "left").select(
        *one_set, F.coalesce("component_id", "class_id").alias("component_id"))
    return (sketches.select("doc_id", *one_set).join(class_groups, one_set, "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents, by four-word shingles."""
    return near_duplicates(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4)
