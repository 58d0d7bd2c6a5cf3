"""Token files: exact round trips, against the tokenizer on whole texts."""

import functools
import os
import random
import zlib

import numpy as np
import pytest

from quotehouse.llm import token_files
from quotehouse.llm.token_files import Coder, PieceEncoder, scaled_frequencies, stored_documents

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@functools.cache
def whole_text_tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return tokenizer


def whole_ids(text):
    return whole_text_tokenizer().encode(text or "", add_special_tokens=False).ids + [0]


ODD_TEXTS = ["", None, " ", "a", "  two  spaces \n\n and lines\t\ttabs ", "it's we'll\nÉté x y", "nul\x00 \x00x y",
             "<|endoftext|> in a text", "\n a \n", "x" * 5000, "日本語 テキスト 🙂 🙂", "a\x1c b\x1c\x1c c\x85 d", "end \n"]


def test_pieces_encode_like_whole_texts():
    rng = random.Random(3)
    texts = [t or "" for t in ODD_TEXTS]
    texts += ["".join(rng.choices(" \n\tab1.'é", k=rng.randrange(1, 40))) for _ in range(2000)]
    found = PieceEncoder(open(TOKENIZER, encoding="utf-8").read()).encode(texts)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == whole_ids(text)[:-1], repr(text)


@pytest.mark.parametrize("n", [0, 1, 63, 64, 5000, 700_001])
def test_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.01, n), 50_000) * 7
    counts = dict(zip(*[x.tolist() for x in np.unique(np.append(ids, 3), return_counts=True)]))
    tokens, scaled, _ = scaled_frequencies(counts)
    coder = Coder(tokens, scaled)
    block = coder.encode(ids)
    assert coder.decode(block).tolist() == ids.tolist()
    parts = [coder.decode(block, k, 1) for k in range(200)]
    assert np.concatenate(parts).tolist() == ids.tolist()
    if n > 1000:
        assert len(block) < 2 * n + 40_000
        with pytest.raises(ValueError):  # a byte damaged on purpose
            coder.decode(block[:-1] + bytes([block[-1] ^ 1]))


def test_documents_come_back_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 3000)
    rng = random.Random(4)
    texts = ODD_TEXTS + [" ".join(rng.choices(["the", "of", "Zebra", "1.5"], k=rng.randrange(300))) for _ in range(200)]
    rows = [((i * 37) % 1009 - 50, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(5)
    found = stored_documents(docs, TOKENIZER).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.array(whole_ids(text), "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark):
    assert stored_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
