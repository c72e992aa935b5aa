"""Best-fit packing of tokenized documents into training sequences.

How a packing looks depends only on how many pieces there are of each length, and
lengths are whole numbers up to the sequence size. So the plan is made from that
short histogram: a dominance reduction after Martello and Toth first fixes small
sets of lengths that no other choice can beat, which shrinks the instance, and
best fit in order of decreasing length places the rest. Spark then numbers the
pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from railtally.llm.steps import Steps
from railtally.llm.words import text_blocks

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# The vocabulary as a definition of the tokenizers library, and the same one as ranks.
VOCABULARY, RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
# The split pattern and the special token of that vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
# The fast encoder's time grows with the square of a run without spaces; longer runs take the other one.
_LONG_RUN = re.compile(rb"[^\x20\x09-\x0D]{3000}|[\x20\x09-\x0D]{3000}")

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def encoder(vocabulary_path: str, ranks_path: str):
    """A function from a UTF-8 text to its token ids, the same from either form of the vocabulary."""
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
    plain = Tokenizer.from_file(vocabulary_path)

    def encode(text: bytes) -> np.ndarray:
        if _LONG_RUN.search(text):
            return np.array(plain.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
        return np.asarray(fast.encode_to_numpy(text.decode(), allowed_special="all"), np.uint32)

    return encode


def token_pieces(spark: SparkSession, documents: DataFrame, vocabulary_folder: str, size: int) -> DataFrame:
    """Each document's tokens, then an end token, cut so that all pieces but the first are ``size`` long."""
    paths = [os.path.join(vocabulary_folder, name) for name in (VOCABULARY, RANKS)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(*paths)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for block in text_blocks(batch.column(1)):
                data, ends, rows = block.data.tobytes(), block.offsets.tolist(), []
                for k in range(block.rows):
                    tokens = np.append(encode(data[ends[k]:ends[k + 1]]), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    stops = range((len(tokens) - 1) % size + 1, len(tokens) + 1, size)
                    start = 0
                    for piece, stop in enumerate(stops):
                        rows.append((ids[block.first_row + k], piece, start, stop - start, zlib.crc32(tokens[start:stop].tobytes())))
                        start = stop
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, PIECES)


class Plan:
    """Where the pieces of each length go, as runs of equally placed pieces.

    A run (length, first, n, sequence, offset, each) places pieces ``first`` to
    ``first + n - 1`` of its length: ``each`` side by side from ``offset`` on in
    every sequence from ``sequence`` on. The number of runs depends on ``size``,
    not on the number of pieces.
    """

    def __init__(self, counts: dict[int, int], size: int):
        self._left = np.zeros(size + 1, np.int64)
        for length, n in counts.items():
            self._left[length] = n
        self._placed = np.zeros(size + 1, np.int64)
        self.size, self.sequences, self.runs = size, 0, []
        while self._reduce():
            pass
        self._best_fit()

    def _place(self, length: int, sequence: int, sequences: int, offset: int, each: int = 1) -> None:
        n = sequences * each
        self.runs.append((length, int(self._placed[length]), n, sequence, offset, each))
        self._placed[length] += n
        self._left[length] -= n

    def _fix(self, lengths: list[int], sequences: int) -> None:
        offset = 0
        for length in lengths:
            self._place(length, self.sequences, sequences, offset)
            offset += length
        self.sequences += sequences

    def _reduce(self) -> bool:
        """Fix every set of one or two lengths that dominates all others with its longest; True if any was."""
        fixed = False
        for length in range(self.size, 0, -1):
            while n := int(self._left[length]):
                room = self.size - length
                self._left[length] -= 1
                others = np.flatnonzero(self._left[:room + 1])
                self._left[length] += 1
                if not len(others):
                    self._fix([length], n if 2 * length > self.size else 1)
                else:
                    partner = int(others[-1])
                    smallest = int(others[0])
                    second = smallest if self._left[smallest] - (smallest == length) > 1 else int(others[1]) if len(others) > 1 else room
                    if partner != room and smallest + second <= room:
                        break
                    self._fix([length, partner], n // 2 if partner == length else min(n, int(self._left[partner])))
                fixed = True
        return fixed

    def _best_fit(self) -> None:
        """Longest first, each piece into the fullest sequence that still holds it."""
        rooms: list[tuple[int, int, int]] = []  # (room, first sequence, sequences), by room
        for length in range(self.size, 0, -1):
            while n := int(self._left[length]):
                at = bisect_left(rooms, (length,))
                room, sequence, sequences = rooms.pop(at) if at < len(rooms) else (self.size, self.sequences, n)
                each = min(room // length, n)
                used = min(n // each, sequences)
                self._place(length, sequence, used, self.size - room, each)
                if sequence == self.sequences:
                    self.sequences, sequences = self.sequences + used, used
                if rest := room - each * length:
                    insort(rooms, (rest, sequence, used))
                if sequences > used:
                    insort(rooms, (room, sequence + used, sequences - used))


def pack(pieces: DataFrame, steps: Steps, size: int) -> DataFrame:
    """Adds sequence_id and offset to a table with doc_id, piece and length (1 to ``size``)."""
    columns = pieces.columns
    # Within a range of rows ordered by length, row numbers of one length are consecutive.
    ordered = steps.store(pieces.repartitionByRange("length", "doc_id", "piece").sortWithinPartitions("length")
                          .withColumn("row", F.monotonically_increasing_id()))
    # One row for each length and for each cut between partitions.
    blocks = ordered.groupBy("length", F.shiftright("row", 33).alias("part")).agg(
        F.min("row").alias("row"), F.count("*").alias("n")).orderBy("row").collect()
    before: dict[int, int] = {}
    first_rows, first_numbers = [], []
    for block in blocks:
        first_rows.append(block.row)
        first_numbers.append(before.get(block.length, 0))
        before[block.length] = first_numbers[-1] + block.n
    plan = Plan(before, size)
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 6)
    first_rows, first_numbers = np.array(first_rows, np.int64), np.array(first_numbers, np.int64)
    run_keys = runs[:, 0] << 48 | runs[:, 1]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, length = (batch.column(name).to_numpy() for name in ("row", "length"))
            block = np.searchsorted(first_rows, row, "right") - 1
            number = row - first_rows[block] + first_numbers[block]
            run = runs[np.searchsorted(run_keys, length << 48 | number, "right") - 1]
            step, beside = np.divmod(number - run[:, 1], run[:, 5])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in columns), pa.array(run[:, 3] + step), pa.array(run[:, 4] + beside * length)],
                [*columns, "sequence_id", "offset"])

    schema = ordered.select(*columns, F.col("row").alias("sequence_id"), F.col("row").alias("offset")).schema
    return ordered.mapInArrow(places, schema)


def packed_sequences(spark: SparkSession, documents: DataFrame, vocabulary_folder: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each document's tokens lie in sequences of at most ``size`` tokens.

    One row per piece: doc_id, piece (from 0), start (the document's tokens before
    it), length, ids_crc32 (checksum of the ids, little-endian unsigned 32-bit),
    sequence_id and offset. Only documents longer than a sequence are cut. Every
    document ends with an end token, so a null or empty text is one token long.
    ``vocabulary_folder`` must be readable on every worker. Other columns are ignored.
    """
    steps = Steps(spark, "packed-sequences")
    return pack(steps.store(token_pieces(spark, documents, vocabulary_folder, size)), steps, size)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents packed into sequences; the vocabulary lies in the folder TOKENIZER_DIR."""
    return packed_sequences(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
