"""Reply-ordered conversations from messages that quote each other.

Neighbouring quoted lines of one nesting level are read as one passage, and its lines,
sentences and some short word runs are hashed. Joined to the messages that first wrote
them, they show which message each one answers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from railtally.llm.steps import Steps
from railtally.llm.words import Spans, TextBlock, signed, text_blocks

# Shorter sentences within a quoted line show nothing; a whole line may be shorter.
SENTENCE_WORDS = 3
# Of each four neighbouring runs of six words one is compared, so nine equal words in a row are enough.
RUN_WORDS = 6
NEAR_RUNS = 4

_MARK = re.compile(r"^\s*(?:>\s?)+")
# "On Monday, Kim wrote:" and its like, right above a quote.
_INTRODUCTION = re.compile(r"(?i)^.{0,200}\b(?:wrote|writes|said|écrit|schrieb|escribió)\s*:\s*$")


def _blocks(text: str) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring lines that are all quoted or all the writer's own: number from 1 of a quoted block, else 0, and its lines."""
    number = 0
    for quoted, lines in groupby(text.split("\n"), key=lambda line: bool(_MARK.match(line))):
        number += quoted
        yield number if quoted else 0, list(lines)


def _passages(text: str) -> Iterator[tuple[int, str]]:
    """Neighbouring lines of one quote level: the number of their quoted block or 0, and their text without marks.

    Of each block, only the quotes of its lowest level.
    """
    for number, lines in _blocks(text):
        marked = [(mark[0].count(">"), line[mark.end():]) if (mark := _MARK.match(line)) else (0, line) for line in lines]
        lowest = min(level for level, _ in marked)
        for level, part in groupby(marked, key=lambda line: line[0]):
            if level == lowest:
                yield number, "\n".join(line for _, line in part).lower()


def _pieces(block: TextBlock, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passage and hash of each line, sentence and chosen word run of the passages."""
    words = Spans(block.word_hashes())
    owner = np.repeat(np.arange(block.rows), block.n_words)
    ends = np.append(owner[1:] != owner[:-1], True)[:len(owner)]
    breaks = np.cumsum(block.data == ord("\n"))[block.starts]
    line = ends | np.append(breaks[1:] != breaks[:-1], True)[:len(owner)]
    sentence = ends | np.isin(block.data[block.ends - 1], list(b".?!"))
    owners, hashes = [], []
    for cuts, least in ((line, 1), (sentence, SENTENCE_WORDS), (line | sentence, SENTENCE_WORDS)):
        stops = np.flatnonzero(cuts) + 1
        begins = np.append(0, stops[:-1])[:len(stops)]
        kept = own[owner[begins]] | (stops - begins >= least)
        owners.append(owner[begins[kept]])
        hashes.append(words.hash(begins[kept], stops[kept]))
    # Of neighbouring runs the one of smallest hash, so that equal stretches choose equal runs.
    _, first = block.windows(RUN_WORDS + NEAR_RUNS - 1)
    near = first[:, None] + np.arange(NEAR_RUNS)
    chosen = np.unique(near[np.arange(len(near)), words.hash(near, near + RUN_WORDS).argmin(1)])
    return np.concatenate([*owners, owner[chosen]]), np.concatenate([*hashes, words.hash(chosen, chosen + RUN_WORDS)])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(row, quote, text) for row, message in enumerate(batch.column(2)) for quote, text in _passages(message.as_py() or "")]
        rows, quotes = (np.array([x[k] for x in found], np.int64) for k in (0, 1))
        for block in text_blocks(pa.array([text for *_, text in found], pa.string())):
            here = slice(block.first_row, block.first_row + block.rows)
            owner, hashes = _pieces(block, quotes[here] == 0)
            at = pa.array(rows[here][owner])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(quotes[here][owner]), signed(hashes)],
                ["conv_id", "turn", "quote", "passage"])


def answered(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, parent, quotes): the message each quoting message answers, and which of its quoted blocks are known.

    That is the earlier message which first wrote most of what is quoted at the lowest
    level there, the later one on a tie. Deeper levels quote what that message quoted.
    Quotes are known by whole lines and sentences, however the lines are wrapped, and by
    any nine words in a row.
    """
    messages = messages.select("conv_id", "turn", "text")
    conv, turn = (messages.schema[name].dataType.simpleString() for name in ("conv_id", "turn"))
    pieces = messages.mapInArrow(_read, f"conv_id {conv}, turn {turn}, quote bigint, passage bigint")
    written = pieces.where("quote = 0").groupBy("conv_id", "passage").agg(F.min("turn").alias("parent"))
    quoted = pieces.where("quote > 0").groupBy("conv_id", "turn", "passage").agg(
        F.count("*").alias("n"), F.collect_set("quote").alias("quotes"))
    return (quoted.join(written, ["conv_id", "passage"]).where("parent < turn")
            .groupBy("conv_id", "turn", "parent").agg(F.sum("n").alias("n"), F.array_distinct(F.flatten(F.collect_list("quotes"))).alias("quotes"))
            .groupBy("conv_id", "turn").agg(F.max_by("parent", F.struct("n", "parent")).alias("parent"),
                                            F.flatten(F.collect_list("quotes")).alias("quotes")))


def own_text(text: str, quotes: list[int]) -> str:
    """A text without the quoted blocks of these numbers and the lines that introduce them."""
    kept: list[str] = []
    for number, lines in _blocks(text):
        if number not in quotes:
            kept += lines
        elif kept and _INTRODUCTION.match(kept[-1]):
            kept.pop()
    return re.sub(r"\n{3,}", "\n\n", "\n".join(kept)).strip() if quotes else text


def _without_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [own_text(text.as_py() or "", quotes.as_py() or []) for text, quotes in zip(batch["text"], batch["quotes"])]
        yield batch.drop_columns(["text", "quotes"]).append_column("text", pa.array(texts, pa.string()))


def reply_order(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Messages without their quotes, each conversation ordered so that answers follow what they answer.

    Only quotes of earlier messages are taken out; other lines with such marks, as in code, stay.

    Returns conv_id, turn, role, parent (the turn answered, null if nothing known is
    quoted), root (the turn that began the thread), depth (answers between it and this
    one) and text, sorted by conversation, root, depth and turn. Equal (conv_id, turn) rows
    are one message, the one of smallest role and text. Rows with a null key cannot be
    placed and are left out. Other columns are ignored.
    """
    steps = Steps(spark, "quoted-threads")
    keys = ["conv_id", "turn"]
    messages = steps.store(messages.where("conv_id is not null and turn is not null").groupBy(*keys)
                           .agg(F.min(F.struct("role", "text")).alias("m")).select(*keys, "m.role", "m.text"))
    parents = steps.store(answered(messages))
    # Each turn of the loop doubles how far up a message sees; those that see their root are done.
    above = parents.select(*keys, F.col("parent").alias("root"), F.lit(1).alias("depth"), F.lit(False).alias("done"))
    while not above.where("not done").isEmpty():
        further = above.select("conv_id", F.col("turn").alias("root"), F.col("root").alias("next"),
                               F.col("depth").alias("more"), F.col("done").alias("ends"))
        moved = above.where("not done").join(further, ["conv_id", "root"], "left").select(
            *keys, F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("ends", F.lit(True)).alias("done"))
        above = steps.store(above.where("done").unionByName(moved))
    placed = (messages.join(parents, keys, "left").join(above.drop("done"), keys, "left")
              .select(*keys, "role", "parent", F.coalesce("root", "turn").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"),
                      "text", "quotes"))
    columns = [f"{field.name} {field.dataType.simpleString()}" for field in placed.drop("text", "quotes").schema]
    return (placed.mapInArrow(_without_quotes, ", ".join([*columns, "text string"]))
            .repartitionByRange("conv_id", "root", "depth", "turn").sortWithinPartitions("conv_id", "root", "depth", "turn"))
