"""Phrases that occur more often than their parts would by chance.

Texts are cut at punctuation and line ends into pieces, and pieces into words. Every phrase
of up to `longest` words is a suffix of a piece, cut to that depth. The suffixes are dealt to
tasks by a hash of their leading words, and each task runs a multikey three-way quicksort over
pointers to them, one word at a time. A partition of equal suffixes at full depth is a phrase,
and its size is the count. Partitions below the least count are abandoned as soon as they
appear. The first ones to go are hash buckets of whole phrases, before any sorting.

Equal phrases of one chunk of text are counted before they are dealt. A very common phrase
then sends one record a chunk, and no task gets more than its share.

Words are compared by 64-bit hashes of language and word. Counts and scores are exact as long
as no two words, and no two phrases of one chunk, share a hash (about once in 2^64 pairs).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotehouse.llm.staging import ship_package, stage
from quotehouse.llm.words import hash_places, mix, text_chunks, word_places
from quotehouse.session import read_table

LEAST = 10
LONGEST = 3
TOP = 2000
# A phrase goes when a longer one that holds it has this share of its count, in percent.
ABSORBED_PERCENT = 50

# Words whose phrases one task sorts at a time.
WORDS_PER_ROUTE = 500_000

NO_LANGUAGE = "und"

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\v\f\r"]] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[[*b" \t"]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _read_words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Per chunk of texts: folded bytes, word starts and ends, text of each word, word keys,
    and whether each word has the next one in its piece."""
    salts = np.asarray(batch.column("salt")).astype(np.uint64)
    for first, _, data, offsets in text_chunks(batch.column("text")):
        starts, ends, counts = word_places(data, offsets, _BETWEEN)
        if not len(starts):
            continue
        text_of = np.repeat(np.arange(first, first + len(counts)), counts)
        keys = mix(hash_places(data, starts, ends) ^ salts[text_of])
        keys[keys == 0] = 1
        breaks = np.cumsum(_BREAK[data], dtype=np.int64)
        joined = np.zeros(len(starts), bool)
        joined[:-1] = (breaks[starts[1:]] == breaks[starts[:-1]]) & (text_of[1:] == text_of[:-1])
        yield _FOLD[data], starts, ends, text_of, keys, joined


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, starts, ends, text_of, keys, _ in _read_words(batch):
            distinct, places, counts = np.unique(keys, return_index=True, return_counts=True)
            body = data.tobytes()
            yield pa.RecordBatch.from_arrays([
                batch.column("lang").take(pa.array(text_of[places])),
                pa.array([body[s:e].decode() for s, e in zip(starts[places].tolist(), ends[places].tolist())]),
                pa.array(distinct.view(np.int64)), pa.array(counts)], ["lang", "word", "key", "f"])


def _deal_phrases(longest: int, routes: int):
    """Packs the phrases of each chunk, counted, into one block for each route."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, keys, joined in _read_words(batch):
                n = len(keys)
                whole = np.ones(n, bool)
                hashes = keys.copy()
                found = []
                for length in range(2, longest + 1):
                    # The word at this depth, where the piece goes on so far.
                    whole &= np.append(joined[length - 2:], np.zeros(length, bool))[:n]
                    fits = max(n - length + 1, 0)
                    hashes[:fits] = mix(hashes[:fits] * _STEP + keys[length - 1:])
                    at = np.flatnonzero(whole)
                    distinct, places, counts = np.unique(hashes[at], return_index=True, return_counts=True)
                    columns = np.zeros((longest, len(distinct)), np.uint64)
                    for depth in range(length):
                        columns[depth] = keys[at[places] + depth]
                    found.append((distinct, columns, counts))
                route = np.concatenate([((h >> np.uint64(32)) * np.uint64(routes)) >> np.uint64(32) for h, _, _ in found])
                columns = np.concatenate([c for _, c, _ in found], axis=1)
                counts = np.concatenate([c for _, _, c in found]).astype(np.uint32)
                # By first word inside a route: equal words side by side take little room.
                order = np.lexsort((columns[0], route))
                route, columns, counts = route[order], columns[:, order], counts[order]
                begins = np.flatnonzero(np.diff(route, prepend=np.uint64(routes)))
                ends = np.append(begins[1:], len(route))
                codec = pa.Codec("zstd", 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(route[begins].astype(np.int64)), pa.array(ends - begins),
                    pa.array([codec.compress(columns[:, b:e].tobytes() + counts[b:e].tobytes(), asbytes=True)
                              for b, e in zip(begins.tolist(), ends.tolist())], pa.binary())], ["route", "n", "block"])
    return run


def _possible(words: np.ndarray, counts: np.ndarray, least: int) -> np.ndarray:
    """Columns whose hash bucket holds `least` counts or more; no other can be frequent."""
    bits = max(int(2 * len(counts)).bit_length(), 1)
    hashes = np.zeros(len(counts), np.uint64)
    for keys in words:
        hashes = (hashes + keys) * _STEP
    buckets = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    return np.flatnonzero((np.bincount(buckets, counts) >= least)[buckets])


def frequent_sequences(words: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the distinct columns of `words` whose counts add up to `least`, and the sums.

    A multikey three-way quicksort over pointers to the columns. All partitions of a depth are
    split together: each by its own pivot into smaller, equal and greater. Equal ones go on to
    the next word, and the others are split again.
    """
    pointers, sizes = np.arange(words.shape[1]), np.array([words.shape[1]])
    for keys in words:
        equal_pointers, equal_sizes = [pointers[:0]], [sizes[:0]]
        while len(pointers):
            part = np.repeat(np.arange(len(sizes)), sizes)
            pivots = keys[pointers[np.cumsum(sizes) - sizes + sizes // 2]]
            key, pivot = keys[pointers], pivots[part]
            side = 3 * part + (key >= pivot) + (key > pivot)
            n = 3 * len(sizes)
            split = np.bincount(side, minlength=n)
            enough = np.bincount(side, counts[pointers], n) >= least
            keep = enough[side]
            side, pointers = side[keep], pointers[keep]
            side %= 3
            split = np.where(enough, split, 0).reshape(-1, 3)
            equal_pointers.append(pointers[side == 1])
            equal_sizes.append(split[:, 1][split[:, 1] > 0])
            pointers = np.concatenate((pointers[side == 0], pointers[side == 2]))
            sizes = np.concatenate((split[:, 0], split[:, 2]))
            sizes = sizes[sizes > 0]
        pointers, sizes = np.concatenate(equal_pointers), np.concatenate(equal_sizes)
    if not len(pointers):
        return pointers, pointers
    begins = np.cumsum(sizes) - sizes
    return pointers[begins], np.add.reduceat(counts[pointers], begins)


def _sort_routes(longest: int, least: int):
    """Counts the phrases of one route after another; the blocks come ordered by route."""
    width = 8 * longest + 4

    def counted(packed: list[tuple[int, bytes]]) -> pa.RecordBatch:
        sizes = [n for n, _ in packed]
        blocks = [pa.decompress(b, n * width, "zstd", asbytes=True) for n, b in packed]
        words = np.concatenate([np.frombuffer(b, np.uint64, longest * n).reshape(longest, n)
                                for b, n in zip(blocks, sizes)], axis=1)
        counts = np.concatenate([np.frombuffer(b, np.uint32, n, 8 * longest * n) for b, n in zip(blocks, sizes)])
        possible = _possible(words, counts, least)
        words, counts = words[:, possible], counts[possible].astype(np.int64)
        places, totals = frequent_sequences(words, counts, least)
        phrases = words[:, places].T
        lengths = (phrases != 0).sum(axis=1)
        offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
        return pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(phrases[phrases != 0].view(np.int64))),
            pa.array(totals.astype(np.int64))], ["words", "f"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, blocks = None, []
        for batch in batches:
            for route, *block in zip(*(batch.column(c).to_pylist() for c in ("route", "n", "block"))):
                if route != current and blocks:
                    yield counted(blocks)
                    blocks = []
                current = route
                blocks.append(block)
        if blocks:
            yield counted(blocks)
    return run


def count_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, text_col: str = "text",
                  lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Stored counts of words and of phrases, per language.

    Words: lang, word, key, f. Phrases of 2 to `longest` words found `least` times or more:
    words (their keys in order), f.
    """
    spark = docs.sparkSession
    ship_package(spark)
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.col(text_col).alias("text"))
    words = stage(texts.mapInArrow(_count_words, "lang string, word string, key long, f long")
                  .groupBy("lang", "word", "key").agg(F.sum("f").alias("f")), "phrase-words")
    total = words.agg(F.sum("f")).first()[0] or 0
    blocks = (texts.select("salt", "text")
              .mapInArrow(_deal_phrases(longest, -(-total // WORDS_PER_ROUTE) or 1), "route long, n long, block binary")
              .repartition("route").sortWithinPartitions("route"))
    return words, stage(blocks.mapInArrow(_sort_routes(longest, least), "words array<long>, f long"), "phrases")


def association(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact for counts of up to 15 digits."""
    wide = [c.cast("decimal(19,0)") for c in (a, left, right)]
    top = (wide[0] * wide[0]).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", top, wide[1] * wide[2])


def mine_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The `top` phrases of each language by association of their parts.

    A phrase occurs `least` times or more. It scores by its weakest cut into two parts (the
    earliest of equal ones): count^2 / (count of the first part * count of the rest), in
    millionths. A phrase goes when a longer one that holds it has half its count or more.
    Returns lang, rank, phrase, a (its count), l and r (the counts of the parts), n (words of
    the language) and score.

    A null text has no words, and a null language counts as "und". Repeated rows count each
    time. Equal scores are ordered by count, then by the phrase's bytes. Other columns are not
    read. A table without words gives no rows.
    """
    words, phrases = count_phrases(docs, least, longest, text_col, lang_col)
    counts = phrases.unionByName(words.where(F.col("f") >= least).select(F.array("key").alias("words"), "f"))
    cuts = (phrases.select("words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .withColumns({"first": F.expr("slice(words, 1, k)"), "rest": F.expr("slice(words, k + 1, size(words))")})
            .join(counts.select(F.col("words").alias("first"), F.col("f").alias("l")), "first")
            .join(counts.select(F.col("words").alias("rest"), F.col("f").alias("r")), "rest"))
    scored = (cuts.groupBy("words", "a")
              .agg(F.min(F.struct(association(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut")))
    # Shorter phrases inside longer ones, with the greatest count of those.
    inside = (phrases.where(F.size("words") > 2)
              .select("f", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("length"), "words")
              .select("f", F.explode(F.expr("transform(sequence(1, size(words) - length + 1), i -> slice(words, i, length))"))
                      .alias("words"))
              .groupBy("words").agg(F.max("f").alias("longer")))
    kept = (scored.join(inside, "words", "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED_PERCENT * F.col("a"))))
    spelled = (kept.select("words", "a", "cut", F.posexplode("words").alias("at", "key"))
               .join(words.select("key", "lang", "word"), "key").groupBy("words", "a", "cut", "lang")
               .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelling")))
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    phrase = F.array_join(F.col("spelling.word"), " ")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (spelled.select("lang", phrase.alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
