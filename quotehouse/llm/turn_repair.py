"""Conversations brought into the order system, user, assistant at the least cost.

A repaired conversation is empty, or has an optional system turn and then turns of user and
assistant that alternate and end with an assistant's. Roles count by their first letter. Turns
are kept, given another role, deleted, or written anew without text; blank and repeated turns
must go.

A conversation is aligned by edit distance to each string of roles that it could become, one
for every feasible length. Each alignment fills only the band of cells that can still beat the
best one so far, and of equally cheap audits the first in ASCII order wins.

Long conversations are cut into blocks of turns. A block is aligned once for every role that
may stand before it, on whichever machine holds it, and only the cheapest way into every role
after it is kept. The blocks' tables are then chained, which is exact, so that the work of one
huge conversation is spread like that of many small ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.staging import ship_package, stage

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")
# Turns of a block, as a power of two.
BLOCK_BITS = 5

BLANKS = " \t\n\v\f\r"
NEVER = 1 << 60

# The role that may follow each one; "" stands before the first turn.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
# Cost and audit of ending after each role.
_ENDS = {"": (0, ""), "a": (0, ""), "u": (INSERT, "I"), "s": (2 * INSERT, "II")}


def _align(turns: list[tuple[str, int]], target: str, limit: int) -> tuple[int, str] | None:
    """Cheapest edits of turns (first letter of the role, cost of keeping) into `target`, if any
    cost at most `limit`. The last edit takes a turn; missing roles come before turns only."""
    n, m = len(turns), len(target)
    floor = sum(extra for _, extra in turns)
    # What deleting a turn costs more than keeping it, at least.
    delete = min((DELETE - extra for _, extra in turns), default=DELETE)

    def least(i: int, j: int) -> int:
        before, after = j - i, (m - j) - (n - i)
        return floor + sum(INSERT * d if d > 0 else -delete * d for d in (before, after))

    if least(0, 0) > limit:
        return None
    cost = {(n, m): 0}
    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            if (i, j) == (n, m) or least(i, j) > limit:
                continue
            options = [c for c, _ in _edits(turns, target, i, j, cost)]
            if options:
                cost[i, j] = min(options)
    if cost.get((0, 0), NEVER) > limit:
        return None
    i = j = 0
    audit = ""
    while (i, j) != (n, m):
        edit = min(e for c, e in _edits(turns, target, i, j, cost) if c == cost[i, j])
        audit += edit
        i, j = i + (edit != "I"), j + (edit != "D")
    return cost[0, 0], audit


def _edits(turns, target, i, j, cost) -> Iterator[tuple[int, str]]:
    """The edits possible at a cell, with the cost from there to the end."""
    if i == len(turns):
        return
    letter, extra = turns[i]
    yield DELETE + cost.get((i + 1, j), NEVER), "D"
    if j < len(target):
        after = cost.get((i + 1, j + 1), NEVER)
        if letter == target[j]:
            yield extra + after, "K"
        if target[j] in ROLES:
            yield REROLE + extra + after, "R"
            yield INSERT + cost.get((i, j + 1), NEVER), "I"


@lru_cache(1 << 14)
def repair_block(marks: str, before: str) -> dict[str, tuple[int, str]]:
    """Cheapest edits of a block that follows the role `before`, for each role it can end with.

    `marks` has two characters a turn: the role's first letter, and "-" if the turn must go,
    "~" if it is truncated, or "." otherwise.
    """
    turns, gone = [], [0]
    for letter, fault in zip(marks[::2], marks[1::2]):
        if fault == "-":
            gone[-1] += 1
        else:
            turns.append((letter, TRUNCATED if fault == "~" else 0))
            gone.append(0)
    n = len(turns)
    best: dict[str, tuple[int, str]] = {}
    for first in (("u", "s") if before == "" else (_NEXT[before],)):
        target = first
        while len(target) < 2 * n + 2:
            target += _NEXT[target[-1]]
        for length in sorted(range(2 * n + 2), key=lambda m: abs(m - n)):
            after = target[length - 1] if length else before
            found = _align(turns, target[:length], best.get(after, (NEVER - 1,))[0])
            if found and found < best.get(after, (NEVER, "")):
                best[after] = found
    # Turns that must go are deleted right after the turn before them: D sorts before all others.
    repaired = {}
    for after, (cost, audit) in best.items():
        text, at = "D" * gone[0], 0
        for edit in audit:
            text += edit
            if edit != "I":
                at += 1
                text += "D" * gone[at]
        repaired[after] = cost + DELETE * sum(gone), text
    return repaired


def chain(tables: list[dict[str, dict[str, tuple[int, str]]]]) -> list[tuple[str, str, int]]:
    """Role before, audit and cost of each block, for the cheapest repair of a conversation."""
    to_end = [{role: cost for role, (cost, _) in _ENDS.items()}]
    for table in reversed(tables):
        to_end.append({before: min((c + to_end[-1].get(after, NEVER) for after, (c, _) in ways.items()), default=NEVER)
                       for before, ways in table.items()})
    to_end.reverse()
    steps, role = [], ""
    for table, rest in zip(tables, to_end[1:]):
        # No audit of a block begins another one's of equal cost, since each ends with a turn.
        _, audit, after, cost = min((c + rest.get(after, NEVER), audit, after, c)
                                    for after, (c, audit) in table[role].items())
        steps.append((role, audit, cost))
        role = after
    cost, audit = _ENDS[role]
    if steps:
        steps[-1] = (steps[-1][0], steps[-1][1] + audit, steps[-1][2] + cost)
    return steps


_TABLE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))


def _repair_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tables = [[{"before": before, "after": after, "cost": cost, "audit": audit}
                   for before in _NEXT for after, (cost, audit) in repair_block(marks, before).items()]
                  for marks in batch.column("marks").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables, _TABLE)], [*batch.schema.names, "ways"])


def _written(first: int, marks: str, before: str, audit: str) -> list[dict]:
    """The turns that a block's audit leaves: place (None if new) and role (None if kept)."""
    turns, at, role = [], 0, before
    for edit in audit:
        if edit != "D":
            role = marks[2 * at] if edit == "K" else _NEXT[role]
            turns.append({"place": None if edit == "I" else first + at, "role": None if edit == "K" else ROLES[role]})
        at += edit != "I"
    return turns


def _chain_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains the blocks of one conversation after another; they come in order."""
    names = ["first", "audit", "cost", "illegal", "turns"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(),
             pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())]))]

    def finish(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
        tables, out, last = [], [], ""
        for _, marks, ways in rows:
            table: dict = {before: {} for before in _NEXT}
            for way in ways:
                table[way["before"]][way["after"]] = way["cost"], way["audit"]
            tables.append(table)
        for (first, marks, _), (before, audit, cost) in zip(rows, chain(tables)):
            letters = last + marks[::2]
            illegal = sum(letters[i:i + 2] not in LEGAL_PAIRS for i in range(len(letters) - 1))
            last = letters[-1]
            out.append((first, audit, cost, illegal, _written(first, marks, before, audit)))
        columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
        return pa.RecordBatch.from_arrays([ids.take(pa.array([0] * len(out))), *columns], ["conversation", *names])

    current, rows = None, []
    for batch in batches:
        ids = batch.column("conversation")
        for i, (key, *row) in enumerate(zip(ids.to_pylist(), *(batch.column(c).to_pylist() for c in ("first", "marks", "ways")))):
            if rows and key != current.to_pylist()[0]:
                yield finish(current, rows)
                rows = []
            current = ids.slice(i, 1)
            rows.append(tuple(row))
    if rows:
        yield finish(current, rows)


@dataclass(frozen=True)
class Repair:
    """The outcome of a repair.

    `audits`: one row per conversation: conversation, gaps (turn numbers missing between the
    first and the last), blank, duplicate and truncated turns, illegal (neighbours whose roles
    can't follow each other), cost, and audit (K kept, R other role, D deleted, I new).
    `turns`: the repaired turns: conversation, block and at (their order), role, text.
    """

    audits: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> Repair:
    """Repair every conversation of a table of turns.

    Turns are ordered by number, nulls first, and equal numbers by role and text. A null role
    or text counts as one space, and rows with a null id are one conversation. A turn has one
    fault at most: blank (only white space), duplicate (role and text as in an earlier one) or
    truncated (not ended by . ! or ?). Other columns are not read; an empty table gives no rows.
    """
    spark = turns.sparkSession
    ship_package(spark)
    rows = turns.select(F.col(id_col).alias("conversation"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit(" ")).alias("text"))
    ended = F.rtrim(F.col("text"), F.lit(BLANKS))
    # Equal starts of texts share a partition, so sorting whole texts inside keeps the order.
    ordered = (rows.repartitionByRange("conversation", "turn", "role", F.substring("text", 1, 50))
               .sortWithinPartitions("conversation", "turn", "role", "text"))
    stored = stage(ordered.select(
        F.monotonically_increasing_id().alias("place"), "*", F.sha2("text", 256).alias("digest"),
        (ended == "").alias("is_blank"), (~F.right(ended, F.lit(1)).isin(".", "!", "?")).alias("is_cut")), "turns")

    key = ["conversation", "role", "digest"]
    repeats = (stored.where(~F.col("is_blank")).groupBy(*key).agg(F.min("place").alias("earliest"), F.count("*").alias("n"))
               .where("n > 1").select(*[F.col(c).alias(f"same_{c}") for c in key], "earliest"))
    same = F.lit(True)
    for c in key:
        same &= F.col(c).eqNullSafe(F.col(f"same_{c}"))
    fault = (F.when(F.col("is_blank"), "blank").when(F.col("place") > F.col("earliest"), "duplicate")
             .when(F.col("is_cut"), "truncated").otherwise("none"))
    marked = (stored.select("place", "turn", "is_blank", "is_cut", *key).join(repeats, same, "left")
              .select("conversation", "place", "turn", "role", fault.alias("fault")))

    letter = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    sign = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", "~").otherwise(".")
    blocks = (marked.groupBy("conversation", F.shiftright("place", BLOCK_BITS).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("place", F.concat(letter, sign).alias("mark")))).alias("marks"),
                   *[F.sum((F.col("fault") == f).cast("long")).alias(f) for f in ("blank", "duplicate", "truncated")])
              .select("conversation", F.col("marks")[0]["place"].alias("first"), F.array_join("marks.mark", "").alias("marks"),
                      "blank", "duplicate", "truncated"))
    blocks = stage(blocks, "turn-blocks")
    id_type = stored.schema["conversation"].dataType.simpleString()
    solved = (blocks.select("conversation", "first", "marks")
              .mapInArrow(_repair_blocks, f"conversation {id_type}, first long, marks string, "
                                          "ways array<struct<before:string,after:string,cost:long,audit:string>>")
              .repartition("conversation").sortWithinPartitions("conversation", "first")
              .mapInArrow(_chain_blocks, f"conversation {id_type}, first long, audit string, cost long, illegal long, "
                                         "turns array<struct<place:long,role:string>>"))
    solved = stage(solved, "turn-audits")

    faults = blocks.groupBy("conversation").agg(*[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    pieces = F.array_sort(F.collect_list(F.struct("first", "audit")))
    audits = solved.groupBy("conversation").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(pieces["audit"], "").alias("audit"))
    numbers = (stored.groupBy("conversation", "turn").count().groupBy("conversation")
               .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")))
    joined = numbers
    for other in (faults, audits):
        renamed = other.withColumnRenamed("conversation", "same")
        joined = joined.join(renamed, F.col("conversation").eqNullSafe(F.col("same"))).drop("same")

    written = solved.select("conversation", F.col("first").alias("block"), F.posexplode("turns").alias("at", "turn"))
    texts = stored.select("place", F.col("role").alias("old_role"), "text")
    repaired = (written.select("conversation", "block", "at", F.col("turn.place").alias("place"), F.col("turn.role").alias("role"))
                .join(texts, "place", "left")
                .select("conversation", "block", "at", F.coalesce("role", "old_role").alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")))
    return Repair(joined, repaired)


def _hash_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        ids = batch.column("conversation")
        for i, (key, line) in enumerate(zip(ids.to_pylist(), batch.column("line").to_pylist())):
            if digest is None or key != current.to_pylist()[0]:
                if digest is not None:
                    yield pa.RecordBatch.from_arrays([current, pa.array([digest.hexdigest()])], ["conversation", "sha256"])
                current, digest = ids.slice(i, 1), hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
    if digest is not None:
        yield pa.RecordBatch.from_arrays([current, pa.array([digest.hexdigest()])], ["conversation", "sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as lines of role:text.

    The turns of one conversation are hashed in order, as they stream through a task.
    """
    line = F.concat_ws(":", "role", "text")
    id_type = turns.schema["conversation"].dataType.simpleString()
    return (turns.select("conversation", "block", "at", line.alias("line")).repartition("conversation")
            .sortWithinPartitions("conversation", "block", "at").select("conversation", "line")
            .mapInArrow(_hash_turns, f"conversation {id_type}, sha256 string"))
