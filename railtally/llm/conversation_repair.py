"""Cheapest repair of conversations with lost, empty, repeated or wrongly attributed messages.

A repaired conversation is empty, or has pairs of a user and an assistant message after at
most one system message. To get there, a message is kept, given another role or deleted, and
empty messages are put in. What is cheapest depends only on the roles and faults from there
on, not on the words. So every conversation becomes a short signature, and equal ends of
signatures share one automaton: sorted from their ends, each node is built once, with the
cost and the best edits from there for each state of the grammar.

A conversation of any length is spread over many tasks. What one task gets of it whole is
its signature, a byte for each message.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from railtally.llm.steps import Steps

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
VISIBLE = r"[^\x20\x09-\x0D]"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
FAULTS = ["none", "blank", "duplicate", "truncated"]
# A signature's letters stand for (initial, fault); a role with another initial is "-".
LETTERS = {chr(65 + k): pair for k, pair in enumerate(product("sua-", FAULTS))}
INITIALS = str.maketrans({letter: initial for letter, (initial, _) in LETTERS.items()})
# The one role that a user or assistant message may have after each initial ("" at the start).
FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}
STATES = list(FOLLOWING)
# What becomes of one message: K keeps it, U and A give it that role, D deletes it; small letters are
# empty messages put in before and, at a conversation's end, after it. One byte stands for each.
ACTIONS = ["".join(parts) for parts in product(["", "u", "a", "ua", "au"], "KUAD", ["", "a", "ua"])]
ACTION_BYTES = {action: chr(48 + k) for k, action in enumerate(ACTIONS)}
TO_EDITS = str.maketrans("uaUA", "IIRR")

# A conversation is cut into pieces of up to so many messages, as a power of two.
PIECE_BITS = 8


class Node(NamedTuple):
    """All ends of conversations that ask for the same edits; lists go by grammar state.

    ``costs`` count from the cheapest state, so that ends that differ by a constant share a node.
    ``choices`` hold the first message's action, its cost and the state after it.
    """

    costs: tuple[int, ...]
    choices: tuple[tuple[str, int, int], ...]


END = Node((0, 2 * INSERT, INSERT, 0), ())
_AT_END = ("", "ua", "a", "")


@lru_cache(maxsize=None)
def extended(letter: str, tail: tuple[int, ...], last: bool) -> Node:
    """The node one message before a node with costs ``tail``; ``last`` if no message follows."""
    initial, fault = LETTERS[letter]
    plain = {}
    for state, before in enumerate(STATES):
        target = FOLLOWING[before]
        options = [(DELETE + tail[state], "D", "D", state)]
        if fault in ("none", "truncated"):
            kept = TRUNCATED if fault == "truncated" else 0
            if initial == target or (initial, before) == ("s", ""):
                options.append((KEEP + kept + tail[STATES.index(initial)], "K", "K", STATES.index(initial)))
            options.append((REROLE + kept + tail[STATES.index(target)], "R", target.upper(), STATES.index(target)))
        plain[state] = min(options)
    choices = []
    for state in range(len(STATES)):
        options, put_in, at = [], "", state
        for _ in range(3):
            cost, edit, action, after = plain[at]
            options.append((cost + INSERT * len(put_in), "I" * len(put_in) + edit, put_in + action, after))
            put_in += FOLLOWING[STATES[at]]
            at = STATES.index(put_in[-1])
        choices.append(min(options))
    least = min(cost for cost, *_ in choices)
    return Node(tuple(cost - least for cost, *_ in choices),
                tuple((action + (_AT_END[after] if last else ""), cost - (0 if last else tail[after]), after)
                      for cost, _, action, after in choices))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best edits of each signature. They come reversed and sorted, so neighbours share their ends' nodes."""
    nodes, previous = [END], ""
    for batch in batches:
        rows = []
        for signature in batch.column(0).to_pylist():
            shared = len(os.path.commonprefix([previous, signature]))
            del nodes[shared + 1:]
            for letter in signature[shared:]:
                nodes.append(extended(letter, nodes[-1].costs, len(nodes) == 1))
            state, total, actions = 0, 0, []
            for node in reversed(nodes[1:]):
                action, cost, state = node.choices[state]
                actions.append(action)
                total += cost
            initials = signature[::-1].translate(INITIALS)
            legal = sum(map(initials.count, ("su", "ua", "au")))
            rows.append((signature, len(initials) - 1 - legal, total, "".join(actions).translate(TO_EDITS),
                         "".join(map(ACTION_BYTES.get, actions)).encode()))
            previous = signature
        columns = zip(*rows) if rows else [[]] * 5
        kinds = pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                         ["reversed", "illegal", "cost", "audit", "actions"])


def _in_order(*columns: str) -> Column:
    """The second column's texts, joined in order of the first."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*columns))), lambda r: r[columns[1]]), "")


class Repair(NamedTuple):
    """``conversations``: one row each. ``messages``: what they say after the repair."""

    conversations: DataFrame
    messages: DataFrame


def repair(spark: SparkSession, conversations: DataFrame) -> Repair:
    """Find every message's first fault and the cheapest edits that give each conversation legal roles.

    ``conversations`` has conv_id, turn, role and text. Messages are read by turn, those
    without one first; messages of one turn in order of role, then text. Faults, in order:
    ``blank`` (nothing visible), ``duplicate`` (role and text seen earlier), ``truncated``
    (the last visible character is none of ``.!?``). Keeping a message costs 0, another role
    3, deleting 4, putting an empty message in 3; blank and duplicate messages must go, and a
    truncated one that stays costs 3 more. Of equally cheap repairs, the one is taken whose
    edits' initials (Delete, Insert, Keep, Rerole) come first in ASCII order.

    The result's ``conversations``: conv_id; gaps (missing turns between the first and the
    last); blank, duplicate and truncated messages; illegal (neighbouring roles that may not
    follow each other); cost; audit (the edits' initials). Its ``messages``: conv_id,
    position (grows in reading order), role and text.

    A null role or text counts as one space. Rows without a conv_id are left out. Repeated
    rows are duplicates. An empty table gives empty results; other columns are ignored.
    """
    steps = Steps(spark, "conversations")
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *[F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")])
    # The ranges give a long conversation to many tasks, and row numbers grow with them.
    rows = steps.store(rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32)))
                       .sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("row", F.monotonically_increasing_id()))
    rows = rows.withColumn("piece", F.shiftright("row", PIECE_BITS))

    said = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    repeats = (rows.groupBy("conv_id", said.alias("said")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("times"))
               .where(F.col("times") > 1).drop("times"))
    last = F.regexp_extract("text", rf"({VISIBLE})[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", 1).when(F.col("row") > F.col("first"), 2).when(~last.isin(".", "!", "?"), 3).otherwise(0))
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.left("role", F.lit(1))), F.lit(0))
    role = F.when(initial == 0, 3).otherwise(initial - 1)
    marked = rows.withColumn("said", said).join(repeats, ["conv_id", "said"], "left").select(
        "conv_id", "piece", "row", fault.alias("fault"), F.char(65 + 4 * role + fault).alias("letter"))

    pieces = marked.groupBy("conv_id", "piece").agg(
        F.min("row").alias("first_row"), F.count(F.lit(1)).alias("size"), _in_order("row", "letter").alias("letters"),
        *[F.count_if(F.col("fault") == k).alias(name) for k, name in enumerate(FAULTS) if k])
    before = F.sum("size").over(Window.partitionBy("conv_id").orderBy("piece")) - F.col("size")
    signatures = steps.store(pieces.withColumn("before", before).groupBy("conv_id").agg(
        F.reverse(_in_order("piece", "letters")).alias("reversed"),
        F.collect_list(F.struct("piece", "first_row", "before", "size")).alias("pieces"),
        *[F.sum(name).alias(name) for name in FAULTS[1:]]))

    plans = (signatures.select("reversed").distinct().repartitionByRange(F.left("reversed", F.lit(64)))
             .sortWithinPartitions("reversed")
             .mapInArrow(_plan, "reversed string, illegal bigint, cost bigint, audit string, actions binary"))
    planned = steps.store(signatures.join(plans, "reversed").drop("reversed"))

    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    turns = rows.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"))
    summary = turns.join(planned, "conv_id").select("conv_id", "gaps", *FAULTS[1:], "illegal", "cost", "audit")

    edits = planned.select("conv_id", F.inline(F.transform("pieces", lambda p: F.struct(
        p["piece"].alias("piece"), p["first_row"].alias("first_row"),
        F.substring("actions", p["before"].cast("int") + 1, p["size"].cast("int")).alias("actions")))))
    action = F.substring("actions", (F.col("row") - F.col("first_row") + 1).cast("int"), F.lit(1)).cast("string")
    changed = F.element_at(F.array(*map(F.lit, ACTIONS)), F.ascii(action) - 47)
    edited = rows.join(edits, ["conv_id", "piece"]).select(
        "conv_id", "row", "role", "text", F.posexplode(F.split(changed, "")).alias("part", "action")).where("action not in ('', 'D')")
    roles = F.when(F.col("action") == "K", F.col("role")).when(F.lower("action") == "u", "user").otherwise("assistant")
    messages = edited.select("conv_id", (F.col("row") * 8 + F.col("part")).alias("position"), roles.alias("role"),
                             F.when(F.col("action").isin("K", "U", "A"), F.col("text")).otherwise("").alias("text"))
    return Repair(summary, messages)


def checksums(messages: DataFrame) -> DataFrame:
    """conv_id and sha256 of each conversation's ``role:text`` lines in order of position.

    A checksum is made from beginning to end, so a conversation's messages pass through one
    task, as a sorted stream that is never held whole.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id == current:
                    sha.update(b"\n")
                else:
                    if sha:
                        done.append((current, sha.hexdigest()))
                    current, sha = conv_id, hashlib.sha256()
                sha.update(line.encode())
            yield finished(done)
        if sha:
            yield finished([(current, sha.hexdigest())])

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in rows], pa.int64()), pa.array([v for _, v in rows], pa.string())], ["conv_id", "sha256"])

    return (messages.select(F.col("conv_id").cast("bigint"), "position", F.concat_ws(":", "role", "text").alias("line"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
            .mapInArrow(digest, "conv_id bigint, sha256 string"))
