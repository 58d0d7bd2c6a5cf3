"""Benchmark passages inside documents, found by q-gram filtering and banded alignment.

If a passage of n characters occurs in a text with at most k edits, the two share at least
n + 1 - q - k * q of the passage's q-grams, and the shared ones lie on neighbouring diagonals
(position in the text minus position in the passage, which moves by at most k). So:

1. Every q-gram of a text is looked up among the benchmark's q-grams.
2. Hits are counted per passage in overlapping bands of diagonals.
3. Bands that reach the bound are aligned with the passage inside the band; matches within the
   edit budget are kept.

Texts are compared with A-Z as a-z and each run of white space as one space. A benchmark item is
looked for in overlapping passages of each of the sizes in PASSAGES: the long ones find it with
edits that are bunched together, and any excerpt of one and a half short ones covers one of those.
The benchmark is the stated query set: it is shipped to the tasks in blocks of bounded size,
and each block meets all texts, which are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.llm.staging import ship_package
from quotehouse.llm.words import text_chunks
from quotehouse.session import read_table

Q = 10
EDIT_SHARE = 0.08
PASSAGES = (240, 80)
BLOCK_BYTES = 8 << 20
ALIGNED_AT_ONCE = 1000

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 22

MATCHES = "item_id long, start long, end long, edits int"


def folded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Comparable bytes, and the place in `data` of each."""
    found = _FOLD[data]
    space = found == 32
    kept = np.flatnonzero(~(space & np.concatenate(([False], space[:-1]))))
    return found[kept], kept


def grams(data: np.ndarray) -> np.ndarray:
    """A hash of the Q bytes that start at each place."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    x = data.astype(np.uint64)
    two = (x[:-1] << np.uint64(8)) | x[1:]
    four = (two[:-2] << np.uint64(16)) | two[2:]
    eight = (four[:-4] << np.uint64(32)) | four[4:]
    found = eight[:len(data) - Q + 1] * _SPREAD + two[8:]
    return (found ^ (found >> np.uint64(29))) * _SPREAD


def edit_budget(n: int) -> int:
    """Edits allowed in a passage of n bytes: few enough that the q-gram bound is above zero."""
    return max(0, min(int(n * EDIT_SHARE), (n - Q) // Q))


def _single(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes that occur once, and their places."""
    values, places, counts = np.unique(codes, return_index=True, return_counts=True)
    return values[counts == 1], places[counts == 1]


class PassageIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.items: list[int] = []
        self.passages: list[np.ndarray] = []
        for item, text in items:
            data, _ = folded(np.frombuffer((text or "").strip().encode(), np.uint8))
            if len(data) < Q:
                continue
            places = set()
            for size in PASSAGES:
                last = max(0, len(data) - size)
                places |= {(first, min(len(data), first + size)) for first in [*range(0, last, size // 2), last]}
            for first, end in sorted(places):
                self.items.append(item)
                self.passages.append(data[first:end])
        # A gram that a passage repeats, as in a ruled line, would meet every place of a text like it.
        found = [_single(grams(p)) for p in self.passages]
        places = [p for _, p in found]
        found = [g for g, _ in found]
        sizes = [len(g) for g in found]
        values = np.concatenate([*found, np.zeros(0, np.uint64)])
        order = np.argsort(values, kind="stable")
        self.grams, self.first, self.count = np.unique(values[order], return_index=True, return_counts=True)
        self.passage = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.place = np.concatenate([*places, np.zeros(0, np.int64)])[order].astype(np.int64)
        self.known = np.zeros(1 << _TABLE_BITS, bool)
        self.known[values >> np.uint64(64 - _TABLE_BITS)] = True
        # An edit spoils at most Q grams, so a match keeps `bound` of them or more.
        self.budget = np.array([min(edit_budget(len(p)), max(n - 1, 0) // Q) for p, n in zip(self.passages, sizes)], np.int64)
        self.bound = np.maximum(np.array(sizes, np.int64) - Q * self.budget, 1)
        self.width = self.budget + 1

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Matches in texts laid end to end: (text, item, first byte, end byte, edits)."""
        body, places = folded(data)
        edges = np.searchsorted(places, offsets)
        codes = grams(body)
        at = np.flatnonzero(self.known[codes >> np.uint64(64 - _TABLE_BITS)])
        if not len(at) or not len(self.grams):
            return []
        entry = np.minimum(np.searchsorted(self.grams, codes[at]), len(self.grams) - 1)
        hit = self.grams[entry] == codes[at]
        at, entry = at[hit], entry[hit]
        text = np.searchsorted(edges, at, "right") - 1
        inside = at + Q <= edges[text + 1]
        at, entry, text = at[inside], entry[inside], text[inside]
        many = self.count[entry]
        posting = np.repeat(self.first[entry] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        at, text, passage = np.repeat(at, many), np.repeat(text, many), self.passage[posting]
        # Below zero where the passage would begin before the texts.
        band = (at - self.place[posting]) // self.width[passage]
        # Each hit counts in its own band and in the one before it: bands are two widths wide.
        keys = np.stack((np.tile(text, 2), np.tile(passage, 2), np.concatenate((band, band - 1))), 1)
        order = np.lexsort(keys.T)
        keys = keys[order]
        new = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(1)))) if len(keys) else np.zeros(0, int)
        counts = np.diff(np.append(new, len(keys)))
        groups = keys[new]
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        likely = groups[counts >= self.bound[groups[:, 1]]]
        lengths = np.array([len(self.passages[p]) for p in likely[:, 1].tolist()], np.int64)
        for length in np.unique(lengths).tolist():
            same = likely[lengths == length]
            for first in range(0, len(same), ALIGNED_AT_ONCE):
                text, passage, band = same[first:first + ALIGNED_AT_ONCE].T
                wanted = np.stack([self.passages[p] for p in passage.tolist()])
                for n, start, end, edits in align(wanted, body, edges[text], edges[text + 1], band * self.width[passage],
                                                  2 * self.width[passage], self.budget[passage]):
                    found.setdefault((int(text[n]), self.items[passage[n]]), []).append((start, end, edits))
        return [(text_, item, int(places[a]), int(places[b - 1]) + 1, edits)
                for (text_, item), spans in found.items() for a, b, edits in joined(spans)]


def joined(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Overlapping matches of one item as one span each, with the most edits of any passage."""
    found: list[tuple[int, int, int]] = []
    for a, b, edits in sorted(spans):
        if found and a < found[-1][1]:
            found[-1] = (found[-1][0], max(b, found[-1][1]), max(edits, found[-1][2]))
        else:
            found.append((a, b, edits))
    return found


def align(wanted: np.ndarray, body: np.ndarray, begins: np.ndarray, ends: np.ndarray, low: np.ndarray,
          width: np.ndarray, budget: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Matches of passages of one length, one a row of `wanted`, each in its own band of `body`.

    Row n may begin from low[n] to low[n] + width[n], give or take its edit budget, and stays
    between begins[n] and ends[n]. Returns (row, start, end, edits) where the budget is met.
    """
    end, edits = _fewest_edits(wanted, body, begins, ends, low - budget, int((width + 2 * budget).max()) + 1)
    good = np.flatnonzero(edits <= budget)
    if not len(good):
        return []
    # The same backwards from the end found gives the start.
    n, most = len(body), int(budget.max())
    start, _ = _fewest_edits(wanted[good, ::-1], body[::-1], n - ends[good], n - begins[good], n - end[good] - most, 2 * most + 1)
    start, end = np.maximum(n - start, begins[good]), np.minimum(end[good], ends[good])
    return [(r, a, b, e) for r, a, b, e in zip(good.tolist(), start.tolist(), end.tolist(), edits[good].tolist()) if a < b]


def _fewest_edits(wanted: np.ndarray, body: np.ndarray, begins: np.ndarray, ends: np.ndarray, low: np.ndarray,
                  width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the best alignment of each whole passage ends, and its edits.

    Only the band of cells is filled in which a passage begins at one of `width` places from `low`.
    """
    places = low[:, None] + np.arange(wanted.shape[1] + width - 1)
    inside = (places >= begins[:, None]) & (places < ends[:, None])
    # No byte of a text in UTF-8 is 255.
    near = np.where(inside, body.take(places, mode="clip"), np.uint8(255))
    steps = np.arange(width, dtype=np.int32)
    row = np.zeros((len(low), width), np.int32)
    for i in range(wanted.shape[1]):
        differs = near[:, i:i + width] != wanted[:, i:i + 1]
        new = row + differs
        new[:, :-1] = np.minimum(new[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    best = row.argmin(axis=1)
    return low + wanted.shape[1] + best, row[np.arange(len(row)), best]


def _blocks(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """The benchmark's items in blocks of about BLOCK_BYTES."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("text")).where(
        "text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).collect()
        yield PassageIndex([tuple(r) for r in rows])


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place where a document holds a passage of a benchmark item.

    Returns doc_id, item_id, start and end (code points of the text, end exclusive) and edits,
    one row per place; documents without one have no row. `benchmark` has item_id and text.
    Null, empty and very short items (under Q bytes) match nothing, and null or empty texts
    hold nothing. Repeated rows of `docs` each give their own results; repeated items give one.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(index) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, _, data, offsets in text_chunks(batch.column("text")):
                    found = index.value.find(data, offsets)
                    if not found:
                        continue
                    text, item, start, end, edits = (np.array(x, np.int64) for x in zip(*found))
                    # Bytes that continue a character don't count.
                    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                    base = points[offsets[text]]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(text + first)), pa.array(item),
                         pa.array(points[start] - base), pa.array(points[end] - base), pa.array(edits.astype(np.int32))],
                        names=["doc_id", "item_id", "start", "end", "edits"])
        return run

    found = [docs.mapInArrow(search(docs.sparkSession.sparkContext.broadcast(index)), f"doc_id {kind}, {MATCHES}")
             for index in _blocks(benchmark)]
    return reduce(DataFrame.union, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with their columns unchanged."""
    ship_package(docs.sparkSession)
    for index in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(batch.num_rows, bool)
                for first, _, data, offsets in text_chunks(batch.column(text_col)):
                    kept[[first + m[0] for m in shared.value.find(data, offsets)]] = False
                yield batch.filter(pa.array(kept))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
