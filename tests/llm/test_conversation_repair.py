"""Conversation repairs against a search over all edits, on made-up chat turns."""

import hashlib
import heapq
import random
import re

from railtally.llm import conversation_repair
from railtally.llm.conversation_repair import checksums, repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, position string, cost string, piece string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Counts, cost, edits and messages of one conversation's (turn, role, text) rows, found by trying all edits."""
    rows = sorted(((turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = [turn for turn, *_ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    open_ends, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, k, last, said = heapq.heappop(open_ends)
        if k == len(rows) and last in ("", "a"):
            return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, edits, list(said)
        if (k, last) in done:
            continue
        done.add((k, last))
        new = next(r for r in NEXT[last] if r != "s")
        ways = [(3, "I", k, new, ((NAMES[new], ""),))]
        if k < len(rows):
            _, role, text = rows[k]
            ways.append((4, "D", k + 1, last, ()))
            if faults[k] in ("", "truncated"):
                kept = 3 * (faults[k] == "truncated")
                ways.append((3 + kept, "R", k + 1, new, ((NAMES[new], text),)))
                if role and role[0] in NEXT[last]:
                    ways.append((kept, "K", k + 1, role[0], ((role, text),)))
        for more, edit, at, state, message in ways:
            heapq.heappush(open_ends, (cost + more, edits + edit, at, state, said + message))


def made_up_conversations(rng):
    words = ["Yes.", "No!", "Why?", "and so", "", " \n", "ok . ", None, "é.", "x" * 40 + "a.", "x" * 40 + "b."]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None, "unknown"]
    for k in range(150):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 8, 30])):
            role = rng.choice(roles) if rng.random() < 0.3 else ("user", "assistant")[turn % 2]
            row = (k, rng.choice([turn, turn, turn, turn + 2, None]), role, rng.choice(words) if rng.random() < 0.5 else f"Line {turn}.")
            yield from [row] * rng.choice([1, 1, 1, 1, 2])


def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch):
    # Pieces of four messages, so that most conversations have several.
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", 2)
    rows = list(made_up_conversations(random.Random(5)))
    table = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA).repartition(5)
    repaired = repair(spark, table)
    said, sums = {}, {r.conv_id: r.sha256 for r in checksums(repaired.messages).collect()}
    for r in repaired.messages.orderBy("conv_id", "position").collect():
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    got = {r.conv_id: r for r in repaired.conversations.collect()}
    assert len(got) == 150
    for conv_id, row in got.items():
        *numbers, messages = cheapest([r[1:] for r in rows if r[0] == conv_id])
        assert list(row)[1:] == numbers, conv_id
        assert said.get(conv_id, []) == messages
        if messages:
            assert sums[conv_id] == hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest()


def test_long_conversation_is_spread_and_stays_in_order(spark):
    rows = spark.range(40_000).selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Line ', id, '.') text").repartition(4)
    repaired = repair(spark, rows)
    assert tuple(repaired.conversations.first()) == (7, 0, 0, 0, 0, 0, 0, "K" * 40_000)
    assert [r.text for r in repaired.messages.orderBy("position").collect()] == [f"Line {k}." for k in range(40_000)]


def test_no_conversations(spark):
    for rows in ([], [(None, 1, "user", "Hello.")]):
        repaired = repair(spark, spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
        assert repaired.conversations.count() == repaired.messages.count() == checksums(repaired.messages).count() == 0
