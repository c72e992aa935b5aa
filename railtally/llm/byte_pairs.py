"""Byte-level byte-pair encoding of whole texts, and decoding.

A text's tokens are those of its pre-tokens, and a corpus repeats the same pre-tokens
over and over. So the texts are cut into pre-tokens once, each distinct one of the whole
corpus is encoded once, and its ids are joined back to every place it stood in.

What is shuffled is one short row for each distinct pre-token of a block of text, some
megabytes long. The places travel as one compressed array for each block, not as a row
each, so a word that makes up a tenth of the corpus adds one row for each block.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from railtally.llm.steps import Steps
from railtally.llm.words import text_blocks
from railtally.session import ship_package

RANKS = "byte_bpe_multi_50k.tiktoken"
# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No pre-token goes on from a visible character to white space: there a long text can be cut.
_BREAK = regex.compile(r"(?<=\S)(?=\s)")
STRETCH = 1 << 20

BLOCK_BYTES = 16 << 20
# Two rows for each block: of kind ``words`` with its distinct pre-tokens, of kind ``texts`` with all else.
BLOCKS = "block bigint, kind string, doc_ids array<bigint>, sizes array<int>, words array<string>, places binary"
# The texts are split by pattern, not at any byte.
_NO_SEPARATORS = np.zeros(256, bool)
# ``size`` encoded pre-tokens of one block: their numbers in it, how many ids each has, and the ids.
ENCODED = "block bigint, size int, numbers binary, counts binary, ids binary"
# Encoded pre-tokens that a task gathers before it writes them out by block.
GATHERED = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from a file with a base64 token and its rank in each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def pre_tokens(text: str, split: regex.Pattern) -> Iterator[list[str]]:
    """The text's pre-tokens in order, in lists of about a megabyte of text."""
    start = 0
    while start < len(text):
        cut = _BREAK.search(text, start + STRETCH) if start + STRETCH < len(text) else None
        end = cut.start() if cut else len(text)
        yield split.findall(text, start, end)
        start = end


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, mostly small, in little more room than their entropy."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=4 * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, size).T).view("<u4").ravel()


def _split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: their distinct pre-tokens, most frequent first, and the number of the one at each place."""
    split, block_id = regex.compile(PATTERN), TaskContext.get().partitionId() << 32
    for batch in batches:
        for block in text_blocks(batch.column(1), _NO_SEPARATORS, BLOCK_BYTES):
            data, ends = memoryview(block.data), block.offsets.tolist()
            numbers, places, sizes = {}, array("I"), []
            for start, end in zip(ends, ends[1:]):
                before = len(places)
                for words in pre_tokens(str(data[start:end], "utf-8"), split):
                    places.extend([numbers.setdefault(word, len(numbers)) for word in words])
                sizes.append(len(places) - before)
            found = np.frombuffer(places, np.uint32)
            words = pa.array(list(numbers), pa.string())
            # Equally frequent ones in alphabetical order, which makes them short when compressed.
            alphabetical = pc.array_sort_indices(words).to_numpy()
            order = alphabetical[np.argsort(-np.bincount(found, minlength=len(numbers))[alphabetical], kind="stable")]
            rank = np.empty(len(numbers), np.uint32)
            rank[order] = np.arange(len(numbers))
            doc_ids = batch.column(0).slice(block.first_row, block.rows).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([block_id, block_id]), pa.array(["words", "texts"]), pa.array([None, doc_ids], pa.list_(pa.int64())),
                 pa.array([None, sizes], pa.list_(pa.int32())), pa.array([words.take(pa.array(order)), None], pa.list_(pa.string())),
                 pa.array([None, packed(rank[found])], pa.binary())],
                ["block", "kind", "doc_ids", "sizes", "words", "places"])
            block_id += 1


def _gathered(blocks: list[int], numbers: list[int], ids: list[list[int]]) -> pa.RecordBatch:
    """Encoded pre-tokens as one row for each block they belong to."""
    blocks, numbers = np.array(blocks, np.int64), np.array(numbers, np.int64)
    order = np.lexsort((numbers, blocks))
    begins = np.flatnonzero(np.diff(blocks[order], prepend=-1)).tolist()
    rows = []
    for begin, end in zip(begins, [*begins[1:], len(order)]):
        chosen = order[begin:end]
        tokens = [ids[k] for k in chosen]
        rows.append((int(blocks[chosen[0]]), end - begin, packed(numbers[chosen]), packed(np.array([len(row) for row in tokens])),
                     packed(np.array([i for row in tokens for i in row]))))
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, [pa.int64(), pa.int32(), *[pa.binary()] * 3])],
                                      ["block", "size", "numbers", "counts", "ids"])


def _texts(doc_ids: list[int], sizes: list[int], places: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The ids of a block's texts, some of them at a time; ``counts`` and ``ids`` go by pre-token number."""
    begins, last, row = np.cumsum(counts) - counts, np.cumsum([0, *sizes]), 0
    while row < len(doc_ids):
        stop = min(max(int(np.searchsorted(last, last[row] + STRETCH, "right")) - 1, row + 1), len(doc_ids))
        at = places[last[row]:last[stop]]
        ends = np.cumsum(counts[at])
        found = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[at] - ends + counts[at], counts[at])]
        offsets = np.append(0, ends)[last[row:stop + 1] - last[row]].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids[row:stop], pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(found.astype(np.int32)))], ["doc_id", "ids"])
        row = stop


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's ids, from its block's encoded pre-tokens and, behind them, the places."""
    parts = []
    for batch in batches:
        for row in range(len(batch)):
            _, size, numbers, counts, ids, doc_ids, sizes, places = (column[row].as_py() for column in batch.columns)
            if places is None:
                counts = unpacked(counts, size)
                parts.append((unpacked(numbers, size), counts, unpacked(ids, int(counts.sum()))))
                continue
            numbers, counts, ids = map(np.concatenate, zip(*parts)) if parts else np.zeros((3, 0), np.int64)
            parts = []
            # Rows of the encoded pre-tokens by number, so that the places can index them.
            order = np.argsort(numbers)
            counts = counts.astype(np.int64)
            begins = (np.cumsum(counts) - counts)[order]
            counts = counts[order]
            ids = ids[np.arange(len(ids)) + np.repeat(begins - np.cumsum(counts) + counts, counts)]
            yield from _texts(doc_ids, sizes, unpacked(places, sum(sizes)), counts, ids)


def encode(spark: SparkSession, documents: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and ids, the token ids of each whole text, without special tokens.

    ``ranks_path`` is a file of token ranks, read once by the driver. A null text is empty
    and has no ids. Repeated rows stay as many as they are; other columns are ignored.
    """
    steps = Steps(spark, "byte-pairs")
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    blocks = steps.store(texts.mapInArrow(_split_blocks, BLOCKS), "kind", compression="zstd")

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = tiktoken.Encoding("ranks", pat_str="(?s:.+)", mergeable_ranks=ranks.value, special_tokens={})
        last, found, gathered = None, None, ([], [], [])
        for batch in batches:
            for block, number, word in zip(*(column.to_pylist() for column in batch.columns)):
                if word != last:
                    last, found = word, whole.encode_ordinary(word)
                for column, value in zip(gathered, (block, number, found)):
                    column.append(value)
            if len(gathered[0]) >= GATHERED:
                yield _gathered(*gathered)
                gathered = ([], [], [])
        yield _gathered(*gathered)

    # Sorted, equal words follow each other, so a task encodes each once and remembers only the last.
    words = (blocks.where("kind = 'words'").select("block", F.posexplode("words").alias("number", "word"))
             .repartition("word").sortWithinPartitions("word"))
    encoded = steps.store(words.mapInArrow(encode_words, ENCODED))
    steps.remove(blocks, "kind=words")
    rows = encoded.unionByName(blocks.where("kind = 'texts'").select("block", "doc_ids", "sizes", "places"), allowMissingColumns=True)
    return (rows.repartition("block").sortWithinPartitions("block", F.col("places").isNotNull())
            .mapInArrow(_assemble, "doc_id bigint, ids array<int>"))


def decoded(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The bytes that the token ids stand for, null for null.

    The token-byte table has as many rows as the vocabulary, so every task gets it whole and
    joins it by position. Ids may end inside a character, so the result is binary.
    """
    ship_package(spark)
    ranks = read_ranks(ranks_path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    table = spark.sparkContext.broadcast(table)

    @F.arrow_udf("binary")
    def join_bytes(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(table.value, pa.binary())
        for row in rows:
            counts = row.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            found = tokens.take(row.flatten())
            ends = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1)
            offsets = pa.py_buffer(ends[np.append(0, np.cumsum(counts))].astype(np.int32))
            yield pa.Array.from_buffers(pa.binary(), len(row), [row.is_valid().buffers()[1], offsets, found.buffers()[2]])

    return join_bytes(ids)


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of the stored documents' token ids and of the bytes decoded from them.

    The ranks lie in the folder TOKENIZER_DIR.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    encoded = encode(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decoded(spark, F.col("ids"), path), 256).alias("decoded_sha256"))
