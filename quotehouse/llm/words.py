"""Words and word shingles of many texts at once, hashed with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z read as a-z. The functions work on the UTF-8 buffer of an
Arrow string column, so no Python string is made per word. Hashes have 64 bits; equal
words always hash alike, and different words share a hash about once in 2^64 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

# Bytes of text hashed at once; one longer text is taken whole.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_FOLD = np.arange(1, 257, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)

_BASE = 0x9E3779B97F4A7C15
_STEPS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                   0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least n + 1 of each."""
    if not _powers or len(_powers["up"]) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about CHUNK_BYTES.

    Yields (first row, end row, bytes, offsets of each text in the bytes). A null text
    counts as empty.
    """
    texts = pa.array(texts) if not isinstance(texts, pa.Array) else texts
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_places(data: np.ndarray, offsets: np.ndarray,
                between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of every word in order, and the number of words of each text.

    `between` marks the bytes that stand between words.
    """
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    word = ~between[data]
    before = np.concatenate(([False], word))[:-1] & ~edges[:-1]
    after = np.concatenate((word, [False]))[1:] & ~edges[1:]
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def hash_places(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end."""
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_FOLD[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of words of each text."""
    starts, ends, counts = word_places(data, offsets)
    return hash_places(data, starts, ends), counts


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and the size of each text's set.

    A text of fewer than SHINGLE_WORDS words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    words, counts = hash_words(data, offsets)
    firsts = np.cumsum(counts) - counts
    text_of = np.repeat(np.arange(len(counts)), counts)
    n = len(words) - SHINGLE_WORDS + 1
    if n > 0:
        whole = text_of[:n] == text_of[SHINGLE_WORDS - 1:]
        sums = np.zeros(n, np.uint64)
        for j in range(SHINGLE_WORDS):
            sums += words[j:j + n] * _STEPS[j]
        hashes, owner = mix(sums[whole]), text_of[:n][whole]
    else:
        hashes, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        sums = counts[short].astype(np.uint64)
        for j in range(SHINGLE_WORDS - 1):
            has = counts[short] > j
            sums[has] += words[firsts[short[has]] + j] * _STEPS[j]
        hashes, owner = np.concatenate((hashes, mix(sums))), np.concatenate((owner, short))
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    sizes = np.bincount(owner, minlength=len(counts))
    ends = np.cumsum(sizes)
    for first, end in zip((ends - sizes).tolist(), ends.tolist()):
        hashes[first:end].sort()
    if len(hashes):
        new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))
        hashes, owner = hashes[new], owner[new]
    return hashes, np.bincount(owner, minlength=len(counts))
