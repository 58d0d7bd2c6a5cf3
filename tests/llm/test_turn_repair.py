"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import random
import re

import pytest

import quotehouse.llm.turn_repair as turn_repair
from quotehouse.llm.turn_repair import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, place string, audit long"
# Made-up turns; several have planted faults.
TEXTS = ["Yes.", "No?", "Why not", "", "\t \n", "Fine! ", "Well, then", None, "So be it."]


def cheapest(rows):
    """(cost, audit, repaired lines) by a search in order of cost, then audit."""
    heap = [(0, "", 0, "", ())]
    done = set()
    while heap:
        cost, audit, i, last, lines = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, list(lines)
        if (i, last) in done:
            continue
        done.add((i, last))
        following = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if role[:1] and role[:1] in following:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))
                for name in ("user", "assistant"):
                    if name[0] in following:
                        heapq.heappush(heap, (cost + extra + 3, audit + "R", i + 1, name[0], (*lines, f"{name}:{text}")))
        for name in ("user", "assistant"):
            if name[0] in following:
                heapq.heappush(heap, (cost + 3, audit + "I", i, name[0], (*lines, f"{name}:")))


def plain_repair(rows):
    """Expected row of every conversation."""
    result = {}
    for conv in {r[0] for r in rows}:
        turns = sorted(((r[1], " " if r[2] is None else r[2], " " if r[3] is None else r[3]) for r in rows if r[0] == conv),
                       key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        seen, marked = set(), []
        for _, role, text in turns:
            body = text.rstrip(" \t\n\v\f\r")
            fault = ("blank" if not body else "duplicate" if (role, text) in seen
                     else "truncated" if body[-1] not in ".!?" else "none")
            seen.add((role, text))
            marked.append((role, text, fault))
        numbers = {t for t, *_ in turns if t is not None}
        cost, audit, lines = cheapest(marked)
        faults = [f for *_, f in marked]
        result[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                        *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
                        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:])),
                        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return result


def found_repair(spark, rows):
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    digests = {r.conversation: r.sha256 for r in conversation_digests(repair.turns).collect()}
    return {r.conversation: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit,
                             digests.get(r.conversation, hashlib.sha256(b"").hexdigest())) for r in repair.audits.collect()}


def made_up_rows(conversations, longest, seed=1):
    rng = random.Random(seed)
    rows = []
    for conv in [None, *range(conversations)]:
        for i in range(rng.randrange(1, longest)):
            role = rng.choice(["user", "assistant"][i % 2:][:1] * 6 + ["system", "user", "assistant", None, "", "tool", "User"])
            text = rng.choice(TEXTS) if rng.random() < 0.4 else f"Answer {rng.randrange(99)}."
            rows.append((conv, rng.choice([i, i, i, 2 * i, None]), role, text, "clash", 1))
            if rng.random() < 0.1:
                rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("bits", [1, 5])
def test_repairs_are_the_cheapest(spark, monkeypatch, bits):
    monkeypatch.setattr(turn_repair, "BLOCK_BITS", bits)
    rows = made_up_rows(250, 12) + [(999, 1, "system", "Be brief.", None, None)]
    assert found_repair(spark, rows) == plain_repair(rows)


def test_one_long_conversation(spark):
    rng = random.Random(2)
    rows = [(7, i, rng.choice(["user", "assistant"]), rng.choice([f"Line {i}.", f"Line {i}.", "Again.", ""]), "", 0)
            for i in range(3000)] + [(8, None, "user", "Hello", "", 0)] * 500
    assert found_repair(spark, rows) == plain_repair(rows)


def test_order_and_texts_of_repaired_turns(spark):
    rows = [(1, 2, "assistant", "Two."), (1, 1, "user", "One"), (1, 3, "assistant", "Three."), (2, 1, "user", " ")]
    repair = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    turns = repair.turns.orderBy("conversation", "block", "at").collect()
    assert [(r.conversation, r.role, r.text) for r in turns] == [
        (1, "user", "One"), (1, "assistant", "Two."), (1, "user", ""), (1, "assistant", "Three.")]
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).audits.collect() == []


def test_patterns_of_audits():
    """Every audit of a block leads to a legal string of roles."""
    for marks in ("a.", "s.s.", "u-", "x.a~", "s.a.u.", "u~u~u~u~"):
        (_, audit, _), = turn_repair.chain([{b: turn_repair.repair_block(marks, b) for b in ("", "s", "u", "a")}])
        written = turn_repair._written(0, marks, "", audit)
        roles = "".join(t["role"][0] if t["role"] else marks[2 * t["place"]] for t in written)
        assert re.fullmatch("(s?(ua)+)?", roles)
