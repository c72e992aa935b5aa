"""Token counts of whole texts by rank-synchronous array merging.

A byte-pair tokenizer joins, in each pre-token, the neighbouring pair of lowest
rank until none is left. Here all pre-tokens of a batch lie in one ragged array
of symbols, and every round joins the lowest-rank pair of each at once. Only the
number of surviving symbols is kept.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from railtally.llm.words import text_blocks
from railtally.session import ship_package

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
# Distinct words whose counts a task remembers (about 150 bytes each).
REMEMBERED_WORDS = 400_000
_NO_RANK = np.iinfo(np.int64).max


class PairMerger:
    """Symbol tables of one byte-pair vocabulary, and the merging of many pre-tokens at once."""

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self._inner = np.full(1024, -1, np.int64)
        self._final = np.full(1024, -1, np.int64)
        for token, number in vocab.items():
            if len(token) == 1 and ord(token) < 1024:
                self._inner[ord(token)] = number
            if len(token) == 1 + len(suffix) and token.endswith(suffix) and ord(token[0]) < 1024:
                self._final[ord(token[0])] = number
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks, self._made = keys[order], order, made[order]

    def surviving(self, pieces: list[str]) -> np.ndarray:
        """Symbols left of each pre-token, given as byte-level characters and never empty."""
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        chars = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        symbols = self._inner[chars]
        ends = np.cumsum(counts)
        symbols[ends - 1] = self._final[chars[ends - 1]]
        pieces_left = np.arange(len(pieces))
        sizes = counts.copy()
        while len(symbols):
            begins = np.cumsum(sizes) - sizes
            pairs = np.full(len(symbols), -1, np.int64)
            pairs[:-1] = symbols[:-1] << 32 | symbols[1:]
            pairs[begins + sizes - 1] = -1
            found = np.searchsorted(self._keys, pairs)
            found[found == len(self._keys)] = 0
            ranks = np.where(self._keys[found] == pairs, self._ranks[found], _NO_RANK)
            lowest = np.minimum.reduceat(ranks, begins)
            counts[pieces_left] = sizes
            joined = (ranks == np.repeat(lowest, sizes)) & (ranks != _NO_RANK)
            # In a run of equal symbols pairs overlap: every other one counts, from the left.
            follows = joined.copy()
            follows[1:] &= joined[:-1]
            follows[0] = False
            if follows.any():
                at = np.arange(len(joined))
                run_start = np.maximum.accumulate(np.where(joined & ~follows, at, 0))
                joined &= (at - run_start) % 2 == 0
            symbols[joined] = self._made[found[joined]]
            kept = np.ones(len(symbols), bool)
            kept[1:] = ~joined[:-1]
            sizes = sizes - np.add.reduceat(joined.astype(np.int64), begins)
            going = lowest != _NO_RANK
            symbols = symbols[kept & np.repeat(going, np.diff(np.append(begins, len(kept))))]
            sizes, pieces_left = sizes[going], pieces_left[going]
        return counts


class TokenCounter:
    """Counts the tokens of whole texts exactly as the vocabulary's own library gives them."""

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        content = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merger = PairMerger(content["model"])
        special = [re.escape(t["content"]) for t in content["added_tokens"]]
        self._special = re.compile("|".join(special)) if special else None
        self._remembered, self._known = remembered, {}

    def _learn(self, words: list[bytes]) -> None:
        pieces, owners, totals = [], [], np.zeros(len(words), np.int64)
        for k, word in enumerate(words):
            parts = [word.decode()]
            if self._special and self._special.search(parts[0]):
                totals[k] = len(self._special.findall(parts[0]))
                parts = self._special.split(parts[0])
            for part in parts:
                for piece, _ in self._split(self._normalize(part)) if part else ():
                    pieces.append(piece)
                    owners.append(k)
        if pieces:
            np.add.at(totals, owners, self._merger.surviving(pieces))
        self._known.update(zip(words, totals.tolist()))

    def count(self, texts: list[bytes]) -> list[int]:
        """Tokens of each UTF-8 text. No token spans white space, so words are counted one by one."""
        words = [text.split() for text in texts]
        seen = set().union(*words)
        new = seen - self._known.keys()
        if len(self._known) + len(new) > self._remembered:
            self._known.clear()
            new = seen
        self._learn(list(new))
        of = self._known.__getitem__
        return [sum(map(of, row)) for row in words]


def token_counts(spark: SparkSession, documents: DataFrame, vocabulary_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) for each text.

    ``vocabulary_path`` is a byte-pair vocabulary with a white-space splitting
    pre-tokenizer, in the JSON form of the ``tokenizers`` library, read once by the
    driver. Begin and end tokens are not added; a special token's string inside a text
    counts as that token. A null text is empty. Other columns are ignored.
    """
    ship_package(spark)
    with open(vocabulary_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition.value)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                data, ends = block.data.tobytes(), block.offsets.tolist()
                counts = counter.count([data[a:b] for a, b in zip(ends[:-1], ends[1:])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, block.rows), pa.array(block.offsets[1:] - block.offsets[:-1]),
                     pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    counted = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the stored documents; the vocabulary lies in the folder TOKENIZER_DIR."""
    return token_counts(spark, spark.read.parquet(f"{data_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
