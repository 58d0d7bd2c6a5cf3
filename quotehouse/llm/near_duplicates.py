"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles
reaches a threshold; linked documents form groups, and one document of each group is kept.

1. Every document gets a signature of 64 MinHash coordinates. Documents with equal shingle
   sets fall into one class, so exact copies cost one row from here on.
2. Every class is posted under each of its 64 (coordinate, value) pairs. A posting nobody
   shares is skipped, and with it every class left with fewer shared postings than the
   match threshold: it can't match any other class. This drops all but the copies.
3. Two classes that match in at least `t` of `n` shared postings must meet in the rarest
   `n - t + 1` of them. Only this prefix is merged into candidate families.
4. Inside a family, coordinate matches are counted and pairs above the match threshold are
   confirmed on their full shingle sets. A large family is cut into blocks, compared two at a
   time, which bounds the size of a task. All blocks meet the first one, and then only the
   classes outside the family's largest group so far meet the others. A task returns only the
   links that connect its classes, never all pairs.

The match threshold follows from the similarity asked for: a pair exactly at it has fewer equal
coordinates at most MISSED of the time; more similar pairs are missed less often.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.llm.components import connected_components
from quotehouse.llm.staging import ship_package, stage
from quotehouse.llm.words import mix, shingle_sets, text_chunks
from quotehouse.session import read_table

COORDINATES = 64
SIMILARITY_PERCENT = 85
MISSED = 3e-6

# Shingles compared in one task, from each of two blocks; a class counts 200 more, so that
# a block holds at most 2000 classes.
BLOCK_SHINGLES = 400_000

_seeds = np.random.default_rng(11)
_FACTORS = _seeds.integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _seeds.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)


def least_matches(percent: int) -> int:
    """How many coordinates two sets of this similarity have in common, but for MISSED of the pairs."""
    p, fewer = percent / 100, 0.0
    for n in range(COORDINATES + 1):
        fewer += math.comb(COORDINATES, n) * p ** n * (1 - p) ** (COORDINATES - n)
        if fewer > MISSED:
            return max(1, n)
    return COORDINATES


def signatures(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The MinHash coordinates (32 bits each) of sets laid end to end; zeros for an empty set."""
    found = np.zeros((len(sizes), COORDINATES), np.uint32)
    some = sizes > 0
    if some.any():
        starts = (np.cumsum(sizes) - sizes)[some]
        for j in range(COORDINATES):
            values = ((hashes * _FACTORS[j] + _SHIFTS[j]) >> np.uint64(32)).astype(np.uint32)
            found[some, j] = np.minimum.reduceat(values, starts)
    return found


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column(1)):
            hashes, sizes = shingle_sets(data, offsets)
            sums = np.zeros((2, len(sizes)), np.uint64)
            some = sizes > 0
            if some.any():
                starts = (np.cumsum(sizes) - sizes)[some]
                sums[0, some] = np.add.reduceat(mix(hashes), starts)
                sums[1, some] = np.add.reduceat(mix(hashes ^ _SHIFTS[0]), starts)
            marks = signatures(hashes, sizes).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array(sizes, pa.int64()),
                 pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                 pa.ListArray.from_arrays(
                     pa.array(np.arange(0, marks.size + 1, COORDINATES, dtype=np.int32)),
                     pa.array(marks.ravel()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "marks"])


def linked_sets(sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> list[tuple[int, int]]:
    """Links that connect similar sets: enough to join each group, at most one per set.

    Pairs need `least_matches` equal coordinates, then `percent` of their union in common.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    joined = np.concatenate(sets)
    marks, least = signatures(joined, sizes), least_matches(percent)
    _, codes = np.unique(joined, return_inverse=True)
    own = np.zeros(len(codes), bool)
    links, left = [], np.arange(len(sets))
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            node = reached.pop()
            likely = left[np.count_nonzero(marks[left] == marks[node], axis=1) >= least]
            if not len(likely):
                continue
            n = sizes[likely]
            firsts = np.cumsum(n) - n
            mine = codes[starts[node]:starts[node] + sizes[node]]
            own[mine] = True
            common = np.add.reduceat(own[codes[np.repeat(starts[likely] - firsts, n) + np.arange(n.sum())]], firsts, dtype=np.int64)
            own[mine] = False
            fresh = likely[100 * common >= percent * (sizes[node] + n - common)]
            links += [(node, x) for x in fresh.tolist()]
            reached += fresh.tolist()
            left = np.setdiff1d(left, fresh, assume_unique=True)
    return links


def _confirm(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Finds the links between the classes of each family in one unit of work."""
    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        links: list[tuple[int, int]] = []
        for _, family in rows.groupby("family", sort=False):
            ids = family["class_id"].to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in family["shingles"]]
            links += [(ids[i], ids[j]) for i, j in linked_sets(sets, percent)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return confirm


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text")):
            hashes, sizes = shingle_sets(data, offsets)
            ends = np.concatenate(([0], np.cumsum(sizes))) * 8
            body = pa.py_buffer(np.ascontiguousarray(hashes))
            shingles = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int64)), body])
            part = batch.slice(first, end - first)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], shingles.cast(pa.binary())],
                                             names=[*part.schema.names[:-1], "shingles"])


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The near-duplicate group of every row of `docs`; documents this similar are linked.

    Returns doc_id, n_shingles (size of the row's shingle set), component_id (the smallest
    id that links reach, the row's own included) and kept (whether the row's id is that
    smallest id). A row whose text is null or has no words is linked with nothing. Rows that
    share an id are one document. A null id stays null and is never kept. Other columns are
    ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stage(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, marks array<int>"), "sketches")
    classes = stage(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n_shingles"),
             F.first("marks").alias("marks")), "classes")
    families = _candidate_families(classes, least_matches(percent))
    groups = _linked_groups(docs, families, percent)
    labels = (classes.select("set_a", "set_b", "class_id")
              .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
              .select("set_a", "set_b", F.coalesce("component", "class_id").alias("component_id")))
    return (sketches.drop("marks").join(labels, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def _candidate_families(classes: DataFrame, matches: int) -> DataFrame:
    """Classes that may have a near duplicate, with the family to compare them in."""
    postings = classes.select("class_id", F.posexplode("marks").alias("pos", "value")).select(
        "class_id", (F.shiftleft(F.col("value").cast("long"), 6) + F.col("pos")).alias("posting"))
    shared = postings.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1")
    prefixes = (postings.join(shared, "posting").groupBy("class_id")
                .agg(F.array_sort(F.collect_list(F.struct("n", "posting"))).alias("found"))
                .where(F.size("found") >= matches)
                .select("class_id", F.explode(F.expr(
                    f"slice(found, 1, size(found) - {matches} + 1)")).alias("p"))
                .select("class_id", F.col("p.posting").alias("posting")))
    prefixes = stage(prefixes, "prefixes")
    first = prefixes.groupBy("posting").agg(F.min("class_id").alias("b"), F.count("*").alias("n"))
    edges = prefixes.join(first.where("n > 1"), "posting").select(
        F.col("class_id").alias("a"), "b").distinct()
    members = connected_components(edges).select(
        F.col("node").alias("class_id"), F.col("component").alias("family"))
    members = stage(members.join(classes.select("class_id", "n_shingles"), "class_id"), "families")
    blocks = members.groupBy("family").agg(
        F.count("*").alias("n"),
        F.ceil(F.sum(F.col("n_shingles") + 200) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    return members.join(blocks.where("n > 1"), "family").select(
        "class_id", "family", "blocks", "n_shingles")


def _linked_groups(docs: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Groups (node, component) of classes that links join: their full shingle sets are similar enough."""
    families = stage(families, "members")
    block = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    links = _compared(docs, families.select("*", block.alias("block"), F.lit(1).alias("open")), percent)
    groups = stage(connected_components(links), "groups")
    large = families.where("blocks > 2")
    if large.isEmpty():
        return groups
    rest = stage(_left_to_compare(large, groups), "left")
    if rest.isEmpty():
        return groups
    return connected_components(_compared(docs, rest, percent).union(groups))


def _left_to_compare(large: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of families whose blocks have met the first one, but not each other, in new blocks.

    A family's largest group so far needs no more links inside it. The other members come into
    the first, open blocks. A family without others has no rows.
    """
    members = stage(large.drop("blocks").join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
                    .withColumn("component", F.coalesce("component", "class_id")), "compared")
    largest = (members.groupBy("family", "component").count()
               .groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
    members = members.join(largest, "family").withColumn("other", F.col("component") != F.col("largest"))
    blocks = [F.ceil(F.sum(F.when(part, F.col("n_shingles") + 200)) / BLOCK_SHINGLES).cast("int")
              for part in (F.col("other"), ~F.col("other"))]
    sizes = members.groupBy("family").agg(blocks[0].alias("open"), blocks[1].alias("closed")).where("open > 0")
    number = F.xxhash64("class_id")
    return members.join(sizes, "family").select(
        "class_id", "family", (F.col("open") + F.col("closed")).alias("blocks"), "n_shingles",
        F.when(F.col("other"), F.pmod(number, "open")).otherwise(F.pmod(number, "closed") + F.col("open"))
        .cast("int").alias("block"), "open")


def _compared(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links found where each member's block meets the family's `open` first blocks, and those all blocks."""
    total = members.agg(F.coalesce(F.sum(F.col("n_shingles") + 200), F.lit(0))).first()[0]
    packs = total // BLOCK_SHINGLES + 1
    # Texts stream past a hash table of the wanted ids, so they are moved once and not sorted.
    wanted = members.select(F.col("class_id").alias("doc_id"), "class_id", "family", "blocks", "block", "open")
    kept = ["class_id", "family", "blocks", "block", "open"]
    sets = docs.join(wanted.hint("shuffle_hash"), "doc_id").select(*kept, "text").mapInArrow(
        _sets, "class_id long, family long, blocks int, block int, open int, shingles binary")
    met = F.when(F.col("block") < F.col("open"), F.col("blocks")).otherwise(F.col("open"))
    others = F.filter(F.sequence(F.lit(0), met - 1), lambda other: other != F.col("block"))
    # Small families share a unit of work; a large one has a unit for each pair of blocks that meet.
    pairs = F.when(F.col("blocks") == 1, F.array(F.struct(
        F.pmod(F.xxhash64("family"), F.lit(packs)).alias("unit"), F.lit(-1).alias("i"), F.lit(-1).alias("j")
    ))).otherwise(F.transform(others, lambda other: F.struct(
        F.col("family").alias("unit"), F.least("block", other).alias("i"), F.greatest("block", other).alias("j"))))
    units = sets.withColumn("p", F.explode(pairs)).select(
        "p.unit", "p.i", "p.j", "class_id", "family", "shingles")
    return stage(units.groupBy("unit", "i", "j").applyInPandas(_confirm(percent), "a long, b long"), "links")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), percent=85)


def keep_one_of_each_group(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """`docs` without the documents whose group has a document with a smaller id."""
    dropped = near_duplicate_groups(docs, percent=percent).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)
