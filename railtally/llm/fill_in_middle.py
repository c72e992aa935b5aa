"""Fill-in-the-middle training texts: the middle of a text moves behind its end.

Texts are stored as UTF-8 and cut between characters. Characters of more than one byte
are the exception in most texts, so only their places and extra bytes are noted. A cut
finds how many extra bytes lie before it by binary search; everything else is a sum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from railtally.llm.words import text_blocks
from railtally.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
OUTPUT = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class CharacterIndex:
    """Code point and byte positions of UTF-8 text, from its multi-byte characters alone."""

    def __init__(self, data: np.ndarray):
        at = np.flatnonzero(data >= 0xC0)
        lead = data[at]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self._bytes = at
        self._sums = np.append(0, np.cumsum(extra))
        self._characters = at - self._sums[:-1]

    def characters(self, positions: np.ndarray) -> np.ndarray:
        """Code points before each byte position, which must lie between characters."""
        return positions - self._sums[np.searchsorted(self._bytes, positions)]

    def bytes(self, characters: np.ndarray) -> np.ndarray:
        """Bytes before each code point."""
        return characters + self._sums[np.searchsorted(self._characters, characters)]


def draws(doc_ids: list[int | None], seed: int) -> np.ndarray:
    """Four numbers below 2**32 for each document, which depend on its id and the seed only."""
    digests = [hashlib.sha256(f"{seed}:{'' if k is None else k}".encode()).digest()[:16] for k in doc_ids]
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def fill_in_middle(spark: SparkSession, documents: DataFrame, moved_percent: int = 90, suffix_first_percent: int = 20,
                   seed: int = 1) -> DataFrame:
    """Each text cut in three at random places and put in the order a model fills it in.

    Columns: doc_id, n (code points), form, prefix_chars and middle_chars (code points), and
    output, the new text. ``moved_percent`` of the texts are changed; of these,
    ``suffix_first_percent`` have form ``spm`` (suffix, prefix, middle), the others ``psm``.
    The rest have form ``plain`` and stay as they are, with null lengths; so do empty texts
    and those that already hold one of the three marks, which could not be restored.

    A null text is empty. Repeated rows get equal results; other columns are ignored.
    """
    ship_package(spark)
    marks = prefix_mark, suffix_mark, middle_mark = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                doc_ids = batch.column(0).slice(block.first_row, block.rows)
                data, index, drawn = block.data.tobytes(), CharacterIndex(block.data), draws(doc_ids.to_pylist(), seed)
                begins = index.characters(block.offsets)
                n = np.diff(begins)
                cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
                places = index.bytes(begins[:-1, None] + cuts)
                forms, outputs = [], []
                for k, (start, end) in enumerate(zip(block.offsets.tolist(), block.offsets[1:].tolist())):
                    text, (first, second) = data[start:end], places[k].tolist()
                    if start == end or drawn[k, 2] % 100 >= moved_percent or any(mark in text for mark in marks):
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    prefix, middle, suffix = data[start:first], data[first:second], data[second:end]
                    if drawn[k, 3] % 100 < suffix_first_percent:
                        forms.append("spm")
                        parts = suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle
                    else:
                        forms.append("psm")
                        parts = prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle
                    outputs.append(b"".join(parts))
                plain = np.array(forms) == "plain"
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(n), pa.array(forms), pa.array(cuts[:, 0], mask=plain), pa.array(cuts[:, 1] - cuts[:, 0], mask=plain),
                     pa.array(outputs, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(move, OUTPUT)


def restored(output: Column, form: Column) -> Column:
    """The original text, from the new one and its form."""
    # The text before the first mark is empty.
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms, lengths and checksums of the stored documents' fill-in-the-middle texts."""
    moved = fill_in_middle(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
