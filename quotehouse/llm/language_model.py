"""Log probability of documents under a probabilistic suffix tree learned from the corpus.

The tree predicts the next byte of a text from the bytes before it, across word borders. A
context of up to DEPTH bytes is retained only if its next-byte distribution diverges enough from
that of its parent, the context without its oldest byte. Each distribution is smoothed towards
its parent's, and the longest retained suffix of what was read gives the prediction. A text's
score is the sum over its bytes, read with A-Z as a-z and white space as one space.

Neither the tree nor the word counts of the baseline fit one machine. The tree is a stored table.
Texts are read in blocks; the distinct grams of a block (a context with its next byte) meet their
log probabilities in a join, and go back to the block's texts. Contexts that end in the same two
bytes form a branch, which is learned and applied on its own. For the baseline, the most frequent
words, at most FREQUENT, are shipped to all tasks; the others meet their scores in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.llm.staging import ship_package, stage
from quotehouse.llm.words import hash_places, text_chunks, word_places
from quotehouse.session import read_table

DEPTH = 5
FREQUENT = 1 << 18
BLOCK_BYTES = 32 << 20

# Divergence from the parent times the context's count, in nats.
LEAST_GAIN = 10.0
SMOOTHING = 4.0

TEXT_END = 0x0A
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32

TREE = "context long, next int, n long"
# The newest two bytes of a context.
BRANCH = "cast({} & 65535 as int) as branch"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        training = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        for first, end, data, offsets in text_chunks(batch.column("text")):
            starts, ends, counts = word_places(data, offsets)
            keys, inverse, n = np.unique(hash_places(data, starts, ends), return_inverse=True, return_counts=True)
            seen = np.bincount(inverse, np.repeat(training[first:end], counts), len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(seen), pa.array(n)],
                                             names=["key", "c", "n"])


def grams_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte of every text, and of each text's end; and the grams of each text.

    A gram packs a byte (lowest) and the DEPTH bytes before it. Before a text stands the end of
    another, and nothing (zero) before that.
    """
    body = _FOLD[data]
    space = body == 32
    # A space is kept before a word, unless the word is its text's first.
    starts, _, counts = word_places(data, offsets)
    kept = ~space
    inner = np.ones(len(starts), bool)
    inner[(np.cumsum(counts) - counts)[counts > 0]] = False
    kept[starts[inner] - 1] = True
    sizes = np.diff(np.concatenate(([0], np.cumsum(kept)))[offsets]) + 1
    ends = np.cumsum(sizes)
    following = np.full(int(ends[-1]) if len(ends) else 0, TEXT_END, np.uint8)
    inside = np.ones(len(following), bool)
    inside[ends - 1] = False
    following[inside] = body[kept]
    grams = following.astype(np.int64)
    for back in range(1, DEPTH + 1):
        grams[back:] |= following[:-back].astype(np.int64) << (8 * back)
    # The first bytes of a text don't see the one before it, only its end.
    for place in range(DEPTH):
        at = (ends - sizes)[sizes > place] + place
        grams[at] = (grams[at] & ((1 << (8 * (place + 1))) - 1)) | (TEXT_END << (8 * (place + 1)))
    return grams, sizes


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sum of each."""
    found, inverse = np.unique(keys, return_inverse=True)
    return found, np.bincount(inverse, n, len(found)).astype(np.int64)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and how often each occurs; faster than by way of an order."""
    keys = np.sort(keys)
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])
    return keys[new], np.diff(np.append(new, len(keys)))


def _number_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give neighbouring texts of about BLOCK_BYTES together the number of their block."""
    first, read = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        sizes = np.array(pc.binary_length(batch.column("text")).fill_null(0), np.int64)
        ends = read + np.cumsum(sizes)
        read = int(ends[-1]) if len(ends) else read
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first + (ends - sizes) // BLOCK_BYTES)],
                                         names=[*batch.schema.names, "block"])


def _block_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct grams of each block with their training counts."""
    block, parts = None, []

    def merged() -> pa.RecordBatch:
        grams, c = summed(*map(np.concatenate, zip(*parts)))
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), block)), pa.array(grams), pa.array(c)],
                                          names=["block", "gram", "c"])

    for batch in batches:
        blocks = batch.column("block").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for low, high in zip(edges, edges[1:]):
            if low == high:
                continue
            if parts and blocks[low] != block:
                yield merged()
                parts = []
            block = blocks[low]
            part = batch.slice(low, high - low)
            held_out = part.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            for first, end, data, offsets in text_chunks(part.column("text")):
                grams, sizes = grams_of(data, offsets)
                held = np.repeat(held_out[first:end], sizes)
                parts.append(_runs(grams[~held]))
                unseen = _runs(grams[held])[0]
                parts.append((unseen, np.zeros(len(unseen), np.int64)))
            if sum(len(p[0]) for p in parts) > 4 << 20:
                parts = [summed(*map(np.concatenate, zip(*parts)))]
    if parts:
        yield merged()


def suffix(packed: np.ndarray, length: int) -> np.ndarray:
    """The newest `length` bytes as a context: the bytes, with the length above them."""
    return (packed & ((1 << (8 * length)) - 1)) | (length << 56)


def retained(grams: np.ndarray, n: np.ndarray, lengths: range, parents: np.ndarray,
             parent_n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (context, next, n) of the contexts of these lengths that differ enough from their parents.

    `parents` are the pairs of context and next byte of the length below, ascending.
    """
    found = []
    for length in lengths:
        pairs, count = summed(grams & ((1 << (8 * (length + 1))) - 1), n)
        number, total = _totals(pairs, count)
        above, above_total = _totals(parents, parent_n)
        at = np.searchsorted(parents, pairs & ((1 << (8 * length)) - 1))
        gain = np.bincount(number, count * np.log(count / total[number] * above_total[above[at]] / parent_n[at]))
        kept = (gain >= LEAST_GAIN)[number]
        found.append((suffix(pairs[kept] >> 8, length), pairs[kept] & 255, count[kept]))
        parents, parent_n = pairs, count
    return tuple(map(np.concatenate, zip(*found)))


def _totals(pairs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each pair's context, and the contexts' totals."""
    _, number = np.unique(pairs >> 8, return_inverse=True)
    return number, np.bincount(number, n)


class SuffixTree:
    """Retained contexts with their next-byte counts."""

    def __init__(self, contexts: np.ndarray, following: np.ndarray, n: np.ndarray):
        order = np.lexsort((following, contexts))
        self.contexts, number = np.unique(contexts[order], return_inverse=True)
        self.total = np.bincount(number, n[order], len(self.contexts))
        self.pairs, self.count = number * 256 + following[order], n[order].astype(np.float64)

    def log10(self, packed: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Log probability of each byte after the bytes packed before it."""
        p = np.full(len(packed), 1 / 256)
        if not len(self.contexts):
            return np.log10(p)
        for length in range(DEPTH + 1):
            key = suffix(packed, length)
            at = np.minimum(np.searchsorted(self.contexts, key), len(self.contexts) - 1)
            known = np.flatnonzero(self.contexts[at] == key)
            pair = at[known] * 256 + following[known]
            place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            n = np.where(self.pairs[place] == pair, self.count[place], 0)
            p[known] = (n + SMOOTHING * p[known]) / (self.total[at[known]] + SMOOTHING)
        return np.log10(p)


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(c).to_numpy().astype(np.int64) for c in names]


def fit_tree(grams: DataFrame) -> DataFrame:
    """The tree of a training corpus given by its distinct grams and counts (gram, c).

    Returns context, next and n. Contexts of two bytes and more are learned branch by branch.
    """
    spark = grams.sparkSession
    seen = grams.where("c > 0")
    # At most 65,536 rows: pairs of bytes.
    pairs = seen.groupBy(F.expr("gram & 65535").alias("pair")).agg(F.sum("c").alias("n")).toPandas()
    pair, n = summed(pairs["pair"].to_numpy(np.int64), pairs["n"].to_numpy(np.int64))
    first, first_n = summed(pair & 255, n)
    short = retained(pair, n, range(1, 2), first, first_n) if len(pair) else (first, first, first)
    rows = zip(*(np.concatenate(x).tolist() for x in zip((np.zeros_like(first), first, first_n), short)))

    def learn(branch: pa.Table) -> pa.Table:
        gram, c = _columns(branch, "gram", "c")
        above = pair >> 8 == (gram[0] >> 8) & 255
        context, following, count = retained(gram, c, range(2, DEPTH + 1), pair[above], n[above])
        return pa.table([context, following.astype(np.int32), count], names=["context", "next", "n"])

    return (seen.groupBy(F.expr(BRANCH.format("shiftright(gram, 8)"))).applyInArrow(learn, TREE)
            .union(spark.createDataFrame(list(rows), TREE)))


def score_grams(grams: DataFrame, tree: DataFrame) -> DataFrame:
    """The log probability of each gram's last byte after those before it: gram, score."""
    # At most 65,792 rows: those of no byte and of one.
    short = [x.astype(np.int64) for x in tree.where(f"context < {2 << 56}").toPandas().to_numpy().T]

    def score(key: tuple, branch: pa.Table, contexts: pa.Table) -> pa.Table:
        gram, = _columns(branch, "gram")
        above = (short[0] == 0) | (short[0] & 255 == key[0].as_py() & 255)
        rows = [np.concatenate((a[above], b)) for a, b in zip(short, _columns(contexts, "context", "next", "n"))]
        return pa.table([gram, SuffixTree(*rows).log10(gram >> 8, gram & 255)], names=["gram", "score"])

    return grams.select("gram").groupBy(F.expr(BRANCH.format("shiftright(gram, 8)"))).cogroup(
        tree.where(f"context >= {2 << 56}").groupBy(F.expr(BRANCH.format("context")))).applyInArrow(
        score, "gram long, score double")


def _score_block(texts: pa.Table, scored: pa.Table) -> pa.Table:
    """The score of each text of a block, given those of the block's grams."""
    known, score = scored.column("gram").to_numpy(), scored.column("score").to_numpy()
    order = np.argsort(known)
    known, score = known[order], score[order]
    sums = [np.zeros(0)]
    for part in texts.column("text").chunks:
        for _, _, data, offsets in text_chunks(part):
            grams, sizes = grams_of(data, offsets)
            sums.append(np.add.reduceat(score[np.searchsorted(known, grams)], np.cumsum(sizes) - sizes))
    return pa.table([texts.column("doc_id"), texts.column("held_out"), np.concatenate(sums)],
                    names=["doc_id", "held_out", "score"])


def tree_scores(docs: DataFrame) -> DataFrame:
    """The score of each row of doc_id, text and held_out under the tree of those not held out."""
    texts = stage(docs.mapInArrow(_number_blocks, "doc_id long, text string, held_out boolean, block long"), "texts")
    found = stage(texts.select("text", "held_out", "block").mapInArrow(_block_grams, "block long, gram long, c long"),
                  "block-grams")
    grams = stage(found.groupBy("gram").agg(F.sum("c").alias("c")), "grams")
    scored = stage(score_grams(grams, stage(fit_tree(grams), "tree")), "gram-scores")
    return texts.groupBy("block").cogroup(found.join(scored, "gram").select("block", "gram", "score").groupBy("block")
                                          ).applyInArrow(_score_block, "doc_id long, held_out boolean, score double")


def score_documents(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Scores of all documents under a model of those that aren't held out.

    `docs` has doc_id, text and the boolean `held_out`. Returns doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score (unigrams with add-one smoothing) and score (the suffix
    tree). Every text ends with an end token; a null or empty text has only that. Rows that
    share an id and a held_out value have their sums in one row. An empty training part leaves
    all bytes equally likely.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col(held_out).alias("held_out"))
    words = stage(docs.select("text", "held_out").mapInArrow(_count_words, "key long, c long, n long")
                  .groupBy("key").agg(F.sum("c").alias("c"), F.sum("n").alias("n")), "words")
    n_texts = docs.where(~F.col("held_out")).count()
    sums = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.when(F.col("c") > 0, 1))).first()
    train_tokens, distinct = sums[0] + n_texts, sums[1] + (n_texts > 0)
    outcomes = train_tokens + distinct + 1
    scores = words.select("key", "n", (F.col("c") > 0).alias("known"), F.log10((F.col("c") + 1) / outcomes).alias("base"))
    least = _frequency_limit(scores)
    frequent = scores.where(F.col("n") >= least).select("key", "known", "base").toPandas().sort_values("key")
    table = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in frequent))
    end_base = float(np.log10((n_texts + 1) / outcomes))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, known, base = table.value
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                starts, ends, counts = word_places(data, offsets)
                found = hash_places(data, starts, ends).view(np.int64)
                text = np.repeat(np.arange(len(counts)), counts)
                at = np.minimum(np.searchsorted(keys, found), max(0, len(keys) - 1))
                hit = keys[at] == found if len(keys) else np.zeros(len(found), bool)
                at, n = at[hit], len(counts)
                rare = np.bincount(text[~hit], minlength=n)
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(counts + 1),
                     pa.array(np.bincount(text[hit], known[at], n).astype(np.int64) + (n_texts > 0)),
                     pa.array(np.bincount(text[hit], base[at], n) + end_base),
                     pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(rare))).astype(np.int32)),
                                              pa.array(found[~hit]))],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "base", "rare"])

    parts = stage(docs.mapInArrow(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, "
                                          "rare array<long>"), "document-scores")
    none = F.lit(0).cast("long")
    rest = (parts.select("doc_id", "held_out", F.explode("rare").alias("key"))
            .join(scores.where(F.col("n") < least), "key")
            .select("doc_id", "held_out", none, F.col("known").cast("long"), "base", F.lit(0.0)))
    tree = tree_scores(docs).select("doc_id", "held_out", none, none, F.lit(0.0), "score")
    return parts.drop("rare").withColumn("score", F.lit(0.0)).union(rest).union(tree).groupBy("doc_id", "held_out").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score"))


def _frequency_limit(scores: DataFrame) -> int:
    """The least count for which no more than FREQUENT words are as frequent."""
    steps = scores.groupBy(F.floor(F.log2("n") * 8).alias("step")).count().collect()
    seen, limit = 0, None
    for row in sorted(steps, key=lambda r: -r["step"]):
        seen += row["count"]
        if seen > FREQUENT:
            break
        limit = row["step"]
    return 1 << 62 if limit is None else int(np.ceil(2 ** (limit / 8)))


def held_out_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by the checksum of their ids, is held out."""
    docs = read_table(spark, tables_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return score_documents(docs.select("doc_id", "text", (F.coalesce(fold, F.lit(0)) == 2).alias("held_out")))
