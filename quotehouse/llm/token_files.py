"""Token ids of a corpus in compact files that decode in parallel.

The ids are coded with a range asymmetric numeral system (rANS) under one static table of
frequencies, counted over the whole corpus and stored with the files. Documents are written
in ascending order of their ids, in blocks of whole documents. A block is coded by itself as
many interleaved streams, which numpy advances together; it keeps the coder's state at
checkpoints, so that a reader can start in its middle, and a checksum.

A stored corpus is a folder with two Parquet tables: `frequencies` (token, frequency) and
`blocks`, one row per block with its documents' ids and lengths and the coded bytes. Spark
writes both, so a lost task is repeated like any other.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotehouse.llm.staging import ship_package, stage, stage_path
from quotehouse.session import read_table

END_OF_DOCUMENT = 0
BLOCK_TOKENS = 1 << 20
STREAMS = 4096
CHECKPOINT_STEPS = 64
# Bytes of memory for the pieces that an encoder remembers.
CACHE_BYTES = 96 << 20
_PIECE_OVERHEAD = 200

_HEADER = struct.Struct("<4sIQIIQ")
_MAGIC = b"RTB1"
_DOUBLE_SPACE = re.compile(r"\s\s")
_WORD_GAP = re.compile(r"(?<=\S)(?= \S)|(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)")
_PLAIN_PIECE = re.compile(r" ?\S+")


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece once.

    Such a tokenizer never merges across the start of a word: cut before a single space, or
    around a single line feed, between two characters that aren't white space, the pieces have
    the same ids as the whole text. Only pieces not seen before reach the tokenizer, many of
    them in one call as lines of one text.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.line_feed = self._ids("\n")
        self.narrow = self.tokenizer.get_vocab_size() <= 1 << 16
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self._pieces(t) for t in texts]
        if self.size > CACHE_BYTES // 2:
            # Pieces still in use move over from the older half when they are met again.
            self.known, self.older, self.size = {}, self.known, 0
        fresh = set().union(*cut).difference(self.known)
        for piece in fresh & self.older.keys():
            self.known[piece] = self.older[piece]
        self._learn([p for p in fresh if p not in self.known])
        self.size += sum(_PIECE_OVERHEAD + len(p) + len(self.known[p]) for p in fresh)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def _learn(self, fresh: list[str]) -> None:
        plain = [p for p in fresh if _PLAIN_PIECE.fullmatch(p)] if len(self.line_feed) == 1 else []
        for first in range(0, len(plain), 200):
            part = plain[first:first + 200]
            ids = self._ids("\n".join(part))
            ends = [*(4 * np.flatnonzero(ids == self.line_feed[0])).tolist(), 4 * len(ids)]
            body, start = ids.tobytes(), 0
            for piece, end in zip(part, ends, strict=True):
                self.known[piece] = body[start:end]
                start = end + 4
        for piece in fresh:
            if piece not in self.known:
                self.known[piece] = self._ids(piece).tobytes()

    @staticmethod
    def _pieces(text: str) -> list[str]:
        if not text:
            return []
        if "\x00" in text or _DOUBLE_SPACE.search(text):
            return _WORD_GAP.split(text)
        return text.replace("\n", "\x00\n\x00").replace(" ", "\x00 ").split("\x00")


# One encoder for each tokenizer in a Python worker, so that later tasks know its pieces.
_encoders: dict[int, PieceEncoder] = {}


def scaled_frequencies(counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray, int]:
    """Tokens, their frequencies scaled to a power of two, and that power; none is zero."""
    tokens = np.array(sorted(counts), np.int64)
    n = np.array([counts[t] for t in tokens.tolist()], np.float64)
    bits = max(16, len(tokens).bit_length() + 2)
    spare = (1 << bits) - len(tokens)
    scaled = 1 + np.floor(n * (spare / max(n.sum(), 1))).astype(np.int64)
    if len(scaled):
        scaled[np.argmax(scaled)] += (1 << bits) - scaled.sum()
    return tokens, scaled.astype(np.uint64), bits


class Coder:
    """Codes arrays of token ids under one table of frequencies."""

    def __init__(self, tokens: np.ndarray, frequencies: np.ndarray):
        self.tokens = np.asarray(tokens, np.int64)
        self.frequency = np.asarray(frequencies, np.uint64)
        self.bits = int(self.frequency.sum()).bit_length() - 1
        self.start = np.cumsum(self.frequency, dtype=np.uint64) - self.frequency
        self.symbol_at = np.repeat(np.arange(len(self.tokens), dtype=np.uint32), self.frequency.astype(np.int64))
        self.number_of = np.zeros(int(self.tokens.max(initial=0)) + 1, np.uint32)
        self.number_of[self.tokens] = np.arange(len(self.tokens))

    def encode(self, ids: np.ndarray) -> bytes:
        """One block. Symbol t belongs to stream t modulo the number of streams."""
        symbols = self.number_of[ids]
        n, streams = len(symbols), max(1, min(STREAMS, len(symbols) // 64))
        steps = -(-n // streams)
        state = np.full(streams, 1 << 31, np.uint64)
        bits, top = np.uint64(self.bits), np.uint64(63 - self.bits)
        words: list[np.ndarray] = []
        marks: list[np.ndarray] = []
        for step in range(steps - 1, -1, -1):
            s = symbols[step * streams:(step + 1) * streams]
            f, x = self.frequency[s], state[:len(s)]
            full = x >= (f << top)
            words.append(x[full].astype(np.uint32))
            x[full] >>= np.uint64(32)
            whole = x // f
            state[:len(s)] = (whole << bits) + (x - whole * f) + self.start[s]
            if step % CHECKPOINT_STEPS == 0:
                marks.append(state.copy())
        words.reverse()
        marks.reverse()
        sizes = np.cumsum([0, *map(len, words)])[:-1:CHECKPOINT_STEPS].astype("<u8") if n else np.zeros(0, "<u8")
        body = b"".join([sizes.tobytes(), *[m.astype("<u8").tobytes() for m in marks],
                         *[w.astype("<u4").tobytes() for w in words]])
        return _HEADER.pack(_MAGIC, zlib.crc32(body), n, streams, len(marks), sum(map(len, words))) + body

    def decode(self, block: bytes, checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
        """The ids of a block, or of some of its stretches between checkpoints."""
        magic, crc, n, streams, n_marks, n_words = _HEADER.unpack_from(block)
        body = memoryview(block)[_HEADER.size:]
        if magic != _MAGIC or zlib.crc32(body) != crc:
            raise ValueError("damaged block of token ids")
        end = n_marks if checkpoints is None else min(n_marks, checkpoint + checkpoints)
        if checkpoint >= end:
            return np.zeros(0, np.uint32)
        at = int(np.frombuffer(body, "<u8", n_marks)[checkpoint])
        state = np.frombuffer(body, "<u8", streams, 8 * (n_marks + checkpoint * streams)).astype(np.uint64)
        words = np.frombuffer(body, "<u4", n_words, 8 * n_marks * (streams + 1))
        first, last = checkpoint * CHECKPOINT_STEPS * streams, min(n, end * CHECKPOINT_STEPS * streams)
        found = np.empty(last - first, np.uint32)
        mask, bits, low = np.uint64((1 << self.bits) - 1), np.uint64(self.bits), np.uint64(1 << 31)
        for begin in range(0, last - first, streams):
            x = state[:min(streams, last - first - begin)]
            slot = x & mask
            s = self.symbol_at[slot]
            found[begin:begin + len(x)] = s
            x[:] = self.frequency[s] * (x >> bits) + slot - self.start[s]
            short = np.flatnonzero(x < low)
            x[short] = (x[short] << np.uint64(32)) | words[at:at + len(short)]
            at += len(short)
        return self.tokens[found].astype(np.uint32)


def _texts(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, list[str]]]:
    """Runs of a few hundred texts, so that a batch of long ones isn't held twice."""
    for first in range(0, batch.num_rows, 256):
        yield first, [t or "" for t in batch.column(column).slice(first, 256).to_pylist()]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, end it with END_OF_DOCUMENT, and write the files below `path`.

    A null text counts as empty and has only the end id. Documents are ordered by id, nulls
    first; rows that share an id are kept, ordered by text. An empty table gives empty files.
    `path` must not exist. Executors get the contents of `tokenizer_file` from Spark.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    tokenizer, number = spark.sparkContext.broadcast(content), zlib.crc32(content.encode())
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def encoder() -> PieceEncoder:
        if number not in _encoders:
            _encoders[number] = PieceEncoder(tokenizer.value)
        return _encoders[number]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, before = encoder(), TaskContext.get().partitionId(), 0
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            for first, texts in _texts(batch, "text"):
                found = [c + end for c in known.encode(texts)]
                sizes = np.array([len(c) // 4 for c in found])
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                if known.narrow:
                    found = [np.frombuffer(c, "<u4").astype("<u2").tobytes() for c in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array([part] * len(texts), pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, pa.binary())],
                    names=["doc_id", "part", "before", "size", "ids"])

    # Partition n holds the n-th range of ids, so parts in order are documents in order.
    order = F.col("doc_id").asc_nulls_first()
    encoded = stage(docs.repartitionByRange(order).sortWithinPartitions(order, "text").mapInArrow(
        encode, "doc_id long, part int, before long, size long, ids binary"), "ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for size, ids in zip(batch.column("size").to_pylist(), batch.column("ids")):
                found = np.bincount(_stored_ids(ids, size), minlength=len(total))
                found[:len(total)] += total
                total = found
        tokens = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int32()), pa.array(total[tokens])], names=["token", "n"])

    # At most one row for each entry of the vocabulary.
    counts = dict(map(tuple, encoded.select("size", "ids").mapInArrow(count, "token int, n long")
                      .groupBy("token").agg(F.sum("n")).collect()))
    tokens, scaled, _ = scaled_frequencies(counts)
    table = pd.DataFrame({"token": tokens.astype(np.int32), "frequency": scaled.astype(np.int64)})
    spark.createDataFrame(table, "token int, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast((tokens, scaled))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(*shared.value)
        held: list[tuple[int, int, int, int, np.ndarray]] = []
        size = 0

        def block() -> pa.RecordBatch:
            doc_ids, parts, before, sizes, ids = zip(*held)
            return pa.RecordBatch.from_pydict(
                {"part": [parts[0]], "before": [before[0]], "n_tokens": [sum(sizes)], "doc_ids": [doc_ids],
                 "lengths": [sizes], "body": [coder.encode(np.concatenate(ids))]}, schema=BLOCK_ARROW)

        for batch in batches:
            for *row, ids in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "part", "before", "size")],
                                 batch.column("ids")):
                if held and (size >= BLOCK_TOKENS or held[-1][1] != row[1] or held[-1][2] + held[-1][3] != row[2]):
                    yield block()
                    held, size = [], 0
                held.append((*row, _stored_ids(ids, row[3])))
                size += row[3]
        if held:
            yield block()

    encoded.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def _stored_ids(ids: pa.Scalar, size: int) -> np.ndarray:
    """Ids kept in two or four bytes each."""
    body = ids.as_py()
    return np.frombuffer(body, "<u2" if len(body) == 2 * size else "<u4")


BLOCK_SCHEMA = ("part int, before long, n_tokens long, doc_ids array<long>, lengths array<long>, body binary")
BLOCK_ARROW = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
                         ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("body", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it), n_tokens, ids.

    `before` counts within one part, a range of document ids; the parts' totals give the rest.
    There is one total for each partition that was written.
    """
    ship_package(spark)
    table = spark.read.parquet(f"{path}/frequencies").toPandas()
    shared = spark.sparkContext.broadcast((table["token"].to_numpy(), table["frequency"].to_numpy()))
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(*shared.value)
        for batch in batches:
            for row in range(batch.num_rows):
                base, doc_ids, lengths, body = (batch.column(c)[row] for c in ("base", "doc_ids", "lengths", "body"))
                ids = coder.decode(body.as_py())
                sizes = lengths.values.to_numpy()
                starts = base.as_py() + np.cumsum(sizes) - sizes
                cuts = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(starts), pa.array(sizes),
                     pa.ListArray.from_arrays(cuts, pa.array(ids.view(np.int32)))],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return (stored.join(F.broadcast(parts), "part")
            .select((F.col("base") + F.col("before")).alias("base"), "doc_ids", "lengths", "body")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids array<int>"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        sums = [zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in ids]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"])


def stored_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write `docs` as token files in shared storage and describe what is read back."""
    spark = docs.sparkSession
    path = stage_path(spark, "tokens")
    write_token_files(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read from the files."""
    return stored_documents(read_table(spark, tables_dir, "documents"))
