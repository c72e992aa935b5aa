"""Benchmark passages in training documents, found by latent semantic retrieval.

A randomised SVD, whose products Spark computes and sums, reduces the TF-IDF vectors of all
the benchmark's items, weighted by how rare words are in all documents, to a latent space of
few dimensions.
Passages of every document are compared with all items there by cosine. The space keeps
only part of an item, so each item has a limit in proportion to what is kept of it.
Candidates are then checked on the words: the longest common subsequence must hold most
of the item, and its answer must be there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from railtally.llm.steps import Steps
from railtally.llm.words import NOT_ALPHANUMERIC, TextBlock, text_blocks

# Passages are two neighbouring steps of this many words, so a shorter item lies in one whole.
STEP_WORDS = 32
# The space has a dimension for every four items, within these bounds.
DIMENSIONS = (128, 512)
# A candidate reaches this share of the cosine that a passage full of the item's words would have.
LEAST_COSINE = 0.5
# Shares of the item's words in common order, and of its last sentence's words, that make a match.
COMMON_SHARE = 0.7
ANSWER_SHARE = 0.5
# Items searched for in one pass over the documents; this bounds what a task holds.
BLOCK_ITEMS = 20_000

_BUCKET_BITS = 15
_SHIFT = np.uint64(64 - _BUCKET_BITS)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _SHIFT).astype(np.int64)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of this task that hold a word of each hashed bucket; bucket -1 counts the texts."""
    counts, texts = np.zeros(1 << _BUCKET_BITS, np.int64), 0
    for batch in batches:
        for block in text_blocks(batch.column(0), NOT_ALPHANUMERIC):
            owner = np.repeat(np.arange(block.rows), block.n_words)
            keys = np.sort(owner << _BUCKET_BITS | _buckets(block.word_hashes(lower=True)))
            keys = keys[np.diff(keys, prepend=-1) > 0]
            counts += np.bincount(keys & ((1 << _BUCKET_BITS) - 1), minlength=len(counts))
            texts += block.rows
    buckets = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(buckets, -1)), pa.array(np.append(counts[buckets], texts))], ["bucket", "n"])


def rarity(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed word, over all documents.

    Words that every document holds keep a little weight, so items made of them can be found.
    """
    rows = (documents.select("text").mapInArrow(_document_frequencies, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((1 << _BUCKET_BITS) + 1)
    counts[rows["bucket"]] = rows["n"]  # the texts go last
    return (np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.1).astype(np.float32)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All passages of each text, one after the other, as hashed words."""
    for batch in batches:
        for block in text_blocks(batch.column(0), NOT_ALPHANUMERIC):
            words, found = _buckets(block.word_hashes(lower=True)), []
            for a, b in zip(block.first_word[:-1].tolist(), block.first_word[1:].tolist()):
                found += [words[k:min(k + 2 * STEP_WORDS, b)] for k in range(a, b, 2 * STEP_WORDS)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64()))], ["words"])


def _vectors(owner: np.ndarray, words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit TF-IDF vectors of word lists: owner, hashed word and value of each cell, by owner."""
    cells, n = np.unique(owner << _BUCKET_BITS | words, return_counts=True)
    owner, words = cells >> _BUCKET_BITS, cells & ((1 << _BUCKET_BITS) - 1)
    value = n * idf[words]
    return owner, words, (value / np.sqrt(np.bincount(owner, value ** 2))[owner]).astype(np.float32)


def _sum_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Sums of the vectors that stand at equal words."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for word, row in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[word] = sums.get(word, np.float32(0)) + np.frombuffer(row.as_buffer(), np.float32, width)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int64()), pa.array([row.tobytes() for row in sums.values()], pa.binary())], ["word", "row"])


def latent_space(spark: SparkSession, passages: DataFrame, idf: np.ndarray, dimensions: int, turns: int = 2) -> np.ndarray:
    """An orthonormal basis of the passages' leading TF-IDF directions, one row for each hashed word.

    Each turn multiplies a random start by the passages' matrix and its transpose where the
    rows are, sums the products by word, and orthogonalises them.
    """
    basis = np.random.default_rng(0).normal(size=(len(idf), dimensions)).astype(np.float32)
    for _ in range(turns):
        basis = np.linalg.qr(basis)[0]
        start = spark.sparkContext.broadcast((basis, idf))

        def product(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            basis, idf = start.value
            total = np.zeros_like(basis)
            for whole in batches:
                for at in range(0, len(whole), 500):
                    batch = whole.slice(at, 500)
                    lists = batch.column(0)
                    owner, word, value = _vectors(
                        np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy(), idf)
                    value = value[:, None]
                    projected = np.add.reduceat(value * basis[word], np.flatnonzero(np.diff(owner, prepend=-1)), 0)
                    order = np.argsort(word, kind="stable")
                    first = np.flatnonzero(np.diff(word[order], prepend=-1))
                    total[word[order[first]]] += np.add.reduceat((value * projected[owner])[order], first, 0)
            words = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words), pa.array([row.tobytes() for row in total[words]], pa.binary())], ["word", "row"])

        sums = (passages.mapInArrow(product, "word bigint, row binary").repartition("word")
                .mapInArrow(partial(_sum_rows, width=dimensions), "word bigint, row binary").toArrow())
        basis = np.zeros_like(basis)
        for word, row in zip(sums["word"].to_pylist(), sums["row"]):
            basis[word] = np.frombuffer(row.as_buffer(), np.float32)
        start.destroy()
    return np.linalg.qr(basis)[0]


class Items:
    """Benchmark items as word lists, with the place of each word as a bit."""

    def __init__(self, ids: list, texts: pa.Array):
        self.ids, self.words, self.answers, self.places = [], [], [], []
        for block in text_blocks(texts, NOT_ALPHANUMERIC):
            hashes, data = block.word_hashes(lower=True), block.data
            sentence_end = np.isin(data, list(b".?!\n"))
            for row in range(block.rows):
                a, b = block.first_word[row:row + 2]
                if a == b:
                    continue
                stops = np.flatnonzero(sentence_end[block.offsets[row]:block.starts[b - 1]])
                answer = int(np.searchsorted(block.starts[a:b], block.offsets[row] + stops[-1])) if len(stops) else 0
                self.ids.append(ids[block.first_row + row])
                self.words.append(hashes[a:b])
                self.answers.append(set(hashes[a + answer:b].tolist()))
                places: dict[int, int] = {}
                for k, word in enumerate(hashes[a:b].tolist()):
                    places[word] = places.get(word, 0) | 1 << k
                self.places.append(places)


def common_words(places: dict[int, int], n_words: int, passage: list[int], least: float = 0) -> int:
    """Length of the longest common subsequence of an item and a passage, with one bit for each word of the item.

    0 if they have fewer than ``least`` words in common in any order.
    """
    masks = list(filter(None, map(places.get, passage)))
    if len(masks) < least or reduce(or_, set(masks), 0).bit_count() < least:
        return 0
    everything = (1 << n_words) - 1
    row = everything
    for mask in masks:
        row = ((row + (row & mask)) | (row & ~mask)) & everything
    return n_words - row.bit_count()


class Searcher:
    """Finds items in documents."""

    def __init__(self, items: Items, basis: np.ndarray, idf: np.ndarray):
        self._items, self.ids = items, items.ids
        # One more row, of zeros, fills up steps at the ends of texts.
        self._basis = np.vstack([basis * idf[:, None], np.zeros((1, basis.shape[1]), np.float32)])
        self._squares = np.append(idf ** 2, np.float32(0))
        lengths = np.array([len(words) for words in items.words])
        owner, word, value = _vectors(np.repeat(np.arange(len(lengths)), lengths), _buckets(np.concatenate(items.words)), idf)
        latent = np.zeros((len(lengths), basis.shape[1]), np.float32)
        for k, a, b in zip(range(len(lengths)), *np.searchsorted(owner, [np.arange(len(lengths)), np.arange(1, len(lengths) + 1)])):
            latent[k] = value[a:b] @ basis[word[a:b]]
        # What the space keeps of an item, and how much of a passage the item can fill, or the passage of it.
        kept = np.maximum((latent ** 2).sum(1), 1e-6)
        self._full = np.sqrt(np.minimum(lengths, 2 * STEP_WORDS) / np.maximum(lengths, 2 * STEP_WORDS)).astype(np.float32)
        self._latent = (latent / (kept * self._full)[:, None]).T.copy()

    def candidates(self, block: TextBlock, hashes: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Text, first word, item and estimated cosine of each passage near an item."""
        steps = -(-block.n_words // STEP_WORDS)
        owner = np.repeat(np.arange(block.rows), steps)
        begins = (np.arange(len(owner)) - (np.cumsum(steps) - steps)[owner]) * STEP_WORDS + block.first_word[owner]
        place = begins[:, None] + np.arange(STEP_WORDS)
        inside = place < np.append(begins[1:], len(hashes))[:, None]
        words = np.where(inside, _buckets(hashes)[np.minimum(place, len(hashes) - 1)], len(self._basis) - 1) if len(hashes) else place
        # Some hundred steps at a time, each time with the next one, stay in the processor's cache.
        some = max(1, min(256, (4 << 20) // len(self.ids)))
        for k in range(0, len(begins), some):
            here = slice(k, k + some + 1)
            projected = self._basis.take(words[here], 0).sum(1)
            norm = self._squares.take(words[here]).sum(1)
            joined = np.flatnonzero(owner[here][1:] == owner[here][:-1])
            projected[joined], norm[joined] = projected[joined] + projected[joined + 1], norm[joined] + norm[joined + 1]
            cosine = (projected[:some] / np.sqrt(norm[:some, None])) @ self._latent
            passage, item = np.nonzero(cosine >= LEAST_COSINE)
            yield from zip(owner[k + passage].tolist(), begins[k + passage].tolist(), item.tolist(),
                           (cosine[passage, item] * self._full[item]).tolist())

    def search(self, block: TextBlock, hashes: np.ndarray) -> dict[tuple[int, int], tuple[int, float, float]]:
        """For each text and item that match: the passage's first word, its cosine and the common share."""
        found: dict[tuple[int, int], tuple[int, float, float]] = {}
        every, bounds = hashes.tolist(), block.first_word.tolist()
        for text, begin, item, cosine in self.candidates(block, hashes):
            n_words = len(self._items.words[item])
            passage = every[max(bounds[text], begin - n_words):min(bounds[text + 1], begin + 2 * STEP_WORDS + n_words)]
            share = common_words(self._items.places[item], n_words, passage, COMMON_SHARE * n_words) / n_words
            if share < COMMON_SHARE:
                continue
            answer = self._items.answers[item]
            if len(answer.intersection(passage)) >= ANSWER_SHARE * len(answer):
                best = found.get((text, item))
                if best is None or (share, cosine) > (best[2], best[1]):
                    found[text, item] = (begin - bounds[text], cosine, share)
        return found


def contamination(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents hold, also reworded: doc_id, item_id, passage_start, cosine, common_share.

    One row for each document and item that match; clean documents have none.
    ``passage_start`` is the first word of the best passage. ``benchmark`` has item_id and
    text; items without words match nothing. A null text is empty. Upper and lower case of
    A-Z and punctuation make no difference. Other columns are ignored.
    """
    steps = Steps(spark, "contamination")
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    benchmark = benchmark.select("item_id", "text").where("text is not null").distinct()
    n_items = benchmark.count()
    schema = f"doc_id bigint, item_id {benchmark.schema['item_id'].dataType.simpleString()}, " \
             "passage_start bigint, cosine double, common_share double"
    found = spark.createDataFrame([], schema)
    if not n_items:
        return found
    idf = rarity(documents)
    passages = steps.store(benchmark.select("text").mapInArrow(_passages, "words array<bigint>").coalesce(8))
    basis = latent_space(spark, passages, idf, min(max(n_items // 4, DIMENSIONS[0]), DIMENSIONS[1]))
    blocks = -(-n_items // BLOCK_ITEMS)
    for number in range(blocks):
        chosen = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toArrow()
        items = Items(chosen["item_id"].to_pylist(), chosen["text"].combine_chunks())
        if not items.words:
            continue
        shared = spark.sparkContext.broadcast(Searcher(items, basis, idf))
        item_type = chosen.schema.field("item_id").type

        def search(batches: Iterator[pa.RecordBatch], shared=shared, item_type=item_type) -> Iterator[pa.RecordBatch]:
            searcher = shared.value
            for batch in batches:
                for block in text_blocks(batch.column(1), NOT_ALPHANUMERIC):
                    matches = searcher.search(block, block.word_hashes(lower=True))
                    texts = pa.array([block.first_row + text for text, _ in matches], pa.int64())
                    values = list(zip(*matches.values())) or [[], [], []]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(texts), pa.array([searcher.ids[item] for _, item in matches], item_type),
                         pa.array(values[0], pa.int64()), pa.array(values[1], pa.float64()), pa.array(values[2], pa.float64())],
                        ["doc_id", "item_id", "passage_start", "cosine", "common_share"])

        found = found.unionByName(documents.mapInArrow(search, schema))
    return found


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the stored benchmark that the stored documents hold."""
    return contamination(spark, *(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
