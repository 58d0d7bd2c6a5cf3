"""Mixing document sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each holding one block of equally many words. Slot i takes
the source in whose share of [0, 1) the i-th van der Corput point falls, so every stretch of
the sequence holds the sources in their target proportions. The k-th slot of a source takes
the k-th block of that source's documents, which are laid end to end in shuffled order; a
source that owes more words than it has starts over.

The rank of a slot among those of its source follows from the binary digits of i, so slots
are made independently of each other, without a window over all of them. Positions of
documents come from running sums within small hash buckets and over the buckets' totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotehouse.llm.staging import ship_package, stage
from quotehouse.llm.text import words
from quotehouse.session import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_PASSES = 2
BLOCK_WORDS = 1024
BUCKET_DOCS = 20_000

# A mixture is configured by source; its sources are planned on Spark's driver.
MAX_SOURCES = 1_000_000


def water_fill(sizes: list[int], weights: list[float], total: float, passes: int = MAX_PASSES) -> list[float]:
    """Split `total` by weight, no share above `passes` times its size.

    What a full share leaves over goes to the others by weight, until none is above.
    """
    caps = [float(passes * s) for s in sizes]
    found = [0.0] * len(sizes)
    rest, left = list(range(len(sizes))), float(total)
    while rest:
        unit = left / sum(weights[i] for i in rest)
        full = [i for i in rest if weights[i] * unit >= caps[i]]
        if not full:
            for i in rest:
                found[i] = weights[i] * unit
            break
        for i in full:
            found[i] = caps[i]
        left = max(0.0, left - sum(caps[i] for i in full))
        rest = [i for i in rest if i not in set(full)]
    return found


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Target words of every source: source, number (in code point order, null last),
    source_size, target and words (the target rounded).

    `sizes` has the columns source and size. The weights repeat over the ordered sources.
    """
    found = sizes.groupBy("source").agg(F.sum("size").alias("n")).limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"a mixture can have {MAX_SOURCES} sources at most")
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    n = [int(r["n"]) for r in found]
    targets = water_fill(n, [float(weights[i % len(weights)]) for i in range(len(n))], share * sum(n))
    rows = [(r["source"], i, n[i], t, min(round(t), MAX_PASSES * n[i])) for i, (r, t) in enumerate(zip(found, targets))]
    return sizes.sparkSession.createDataFrame(
        rows, "source string, number int, source_size long, target double, words long")


def ranks(slots: np.ndarray, bits: int, low: np.ndarray) -> np.ndarray:
    """For each slot i, how many earlier slots have a bit-reversed number below `low`.

    The numbers below i split into one run per set bit of i, whose reversals are evenly
    spaced.
    """
    total = np.zeros(len(slots), np.int64)
    for k in range(bits):
        step = 1 << (bits - k)
        higher = (slots >> (k + 1)) << (k + 1)
        start = reverse_bits(higher, bits)
        below = np.clip(-((start - low) // step), 0, 1 << k)
        total += np.where((slots >> k) & 1 == 1, below, 0)
    return total


def reverse_bits(x: np.ndarray, bits: int) -> np.ndarray:
    """The van der Corput point of each number, times two to the power of `bits`."""
    found = np.zeros(len(x), np.int64)
    for k in range(bits):
        found |= ((x >> k) & 1) << (bits - 1 - k)
    return found


def schedule(spark: SparkSession, blocks: list[int]) -> DataFrame:
    """The slots of a mix that takes `blocks[n]` blocks of source number n.

    Returns slot, number (of the source) and block (the slot's rank among those of its
    source, which is the number of the block it takes).
    """
    ship_package(spark)
    bits = max(1, 2 * sum(blocks)).bit_length()
    ends = np.array([0, *np.cumsum(blocks)], dtype=object)
    edges = np.array([int(e) * (1 << bits) // max(1, int(ends[-1])) for e in ends], np.int64)
    wanted = np.array(blocks, np.int64)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(0).to_numpy()
            source = np.searchsorted(edges, reverse_bits(slots, bits), "right") - 1
            block = ranks(slots, bits, edges[source + 1]) - ranks(slots, bits, edges[source])
            used = block < wanted[source]
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots[used]), pa.array(source[used].astype(np.int32)), pa.array(block[used])],
                names=["slot", "number", "block"])

    return spark.range(1 << bits if sum(blocks) else 0).mapInArrow(fill, "slot long, number int, block long")


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words of every document."""
    return docs.select(F.col("doc_id"), F.col("source").cast("string").alias("source"),
                       F.size(words(F.col("text"))).cast("long").alias("size"))


def mix(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """The mix of documents given by doc_id, source and size, to the words in `targets`.

    Returns one row per piece of a document in a slot: slot, number (of the source), doc_id,
    pass (0, or 1 when the source repeats), first_word and n_words. Pieces of a source add up
    to its target exactly. Reruns give the same mix. Documents without words have no piece.
    Rows that share an id and a source are laid beside each other.
    """
    plan = [(r["number"], r["words"]) for r in targets.select("number", "words").orderBy("number").collect()]
    blocks = [-(-w // block_words) for _, w in plan]
    place = F.xxhash64("doc_id", F.lit(seed))
    buckets = sizes.count() // BUCKET_DOCS + 1
    rows = (sizes.where("size > 0").join(F.broadcast(targets.withColumnRenamed("source", "of")),
                                         F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "number", "size", "source_size", "words", place.alias("place"),
                    F.pmod(place, F.lit(buckets)).alias("bucket")))
    within = Window.partitionBy("number", "bucket").orderBy("place", "doc_id", "size")
    before = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("number", "bucket").agg(F.sum("size").alias("n")).select(
        "number", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    laid = (rows.withColumn("end", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .join(starts, ["number", "bucket"])
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))))
            .withColumn("start", F.col("base") + F.col("end") - F.col("size") + F.col("pass") * F.col("source_size"))
            .withColumn("stop", F.least(F.col("start") + F.col("size"), F.col("words")))
            .where("start < stop"))
    pieces = (laid.withColumn("block", F.explode(F.expr(
        f"sequence(start div {block_words}, (stop - 1) div {block_words})")))
        .select("number", "block", "doc_id", "pass",
                (F.greatest("start", F.col("block") * block_words) - F.col("start")).alias("first_word"),
                (F.least("stop", (F.col("block") + 1) * block_words)
                 - F.greatest("start", F.col("block") * block_words)).alias("n_words")))
    return schedule(sizes.sparkSession, blocks).join(pieces, ["number", "block"]).select(
        "slot", "number", "doc_id", "pass", "first_word", "n_words")


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix of all documents takes of each: doc_id, size, source_size, target, taken."""
    sizes = stage(document_sizes(read_table(spark, tables_dir, "documents")), "sizes")
    targets = source_targets(sizes)
    taken = mix(sizes, targets).groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    by_source = F.broadcast(targets.withColumnRenamed("source", "of"))
    return (sizes.join(by_source, F.col("source").eqNullSafe(F.col("of"))).join(taken, "doc_id", "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, with the columns of `docs`: once for each pass that takes them.

    Documents stay whole: the last one that a source's target reaches is taken if the target
    holds at least half of it. Documents without words, and those beyond their source's target,
    are left out. Rows alike in id, source and text are taken or left together.
    """
    # Ids may be null or shared, so a row is known by its content as well.
    key = F.xxhash64("doc_id", "source", "text")
    sizes = stage(document_sizes(docs.select(key.alias("doc_id"), "source", "text")), "sizes")
    taken = mix(sizes, source_targets(sizes)).groupBy("doc_id", "pass").agg(F.sum("n_words").alias("n"))
    wanted = (taken.join(sizes.groupBy("doc_id").agg(F.sum("size").alias("size")), "doc_id")
              .where(2 * F.col("n") >= F.col("size")).groupBy(F.col("doc_id").alias("mix_key"))
              .agg(F.count("*").cast("int").alias("mix_copies")))
    # The row is packed, so that its columns may have any name.
    return (docs.select(F.struct(*docs.columns).alias("row"), key.alias("mix_key")).join(wanted.hint("shuffle_hash"), "mix_key")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).select("row.*"))
