"""Document scores: unigrams against plain Python, the suffix tree as a distribution."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quotehouse.llm import language_model
from quotehouse.llm.language_model import SuffixTree, fit_tree, grams_of, score_documents


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in lower.translate({c: " " for c in range(9, 14)}).split(" ") if w] + [None]


@pytest.mark.parametrize("frequent", [1 << 18, 20, 0])
def test_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rng = random.Random(6)
    parts = ["the", "ing", "er", "AN", "é", "st", "ou"]
    rows = [(i, " ".join("".join(rng.choices(parts, k=rng.randrange(1, 7))) for _ in range(rng.randrange(60))),
             i % 7 == 2, 1) for i in range(200)]
    rows += [(1000, None, False, 1), (1001, "", True, 1), (1002, "\tnever\nseen 日本 🙂", True, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, n_tokens int")
    seen = Counter(t for _, text, held_out, _ in rows if not held_out for t in tokens(text))
    total, distinct = sum(seen.values()), len(seen)
    found = {r.doc_id: r for r in score_documents(docs).collect()}
    assert len(found) == len(rows)
    for i, text, held_out, _ in rows:
        ts, r = tokens(text), found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out, len(ts), sum(t in seen for t in ts), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (total + distinct + 1)) for t in ts))
        assert r.score < 0
    # The texts' log probability under the rule that made them is the best that a model can reach.
    held = [(i, text.split()) for i, text, held_out, _ in rows[:200] if held_out]
    best = sum(math.log10(1 / 60) + sum(math.log10(1 / 6) - math.log10(7) * len(re.findall("|".join(parts), w)) for w in ws)
               for _, ws in held)
    assert 1.1 * best < sum(found[i].score for i, _ in held) < best


def test_next_byte_distributions_sum_to_one(spark):
    text = " ".join(["there"] * 500 + ["then"] * 300 + ["other"] * 200 + ["é"] * 9)
    offsets = np.array([0, len(text.encode())])
    grams, _ = grams_of(np.frombuffer(text.encode(), np.uint8), offsets)
    counts = spark.createDataFrame([(int(g), 1) for g in grams], "gram long, c long").groupBy("gram").sum("c")
    tree = SuffixTree(*fit_tree(counts.toDF("gram", "c")).toPandas().to_numpy(np.int64).T)
    following = np.arange(256)
    for before in (b" ", b" the", b"other", b" zz", b""):
        packed = np.full(256, int.from_bytes(before[-5:], "big"))
        assert (10 ** tree.log10(packed, following)).sum() == pytest.approx(1)
    assert len(tree.contexts) > 3


def test_rare_contexts_are_retained_in_a_large_corpus(spark):
    rows = [(int.from_bytes(g, "big"), c) for g, c in [(b"banana", 10**9), (b"ananas", 10**9), (b"xqxqxz", 20), (b"bqxqxa", 20)]]
    tree = fit_tree(spark.createDataFrame(rows, "gram long, c long"))
    assert (int.from_bytes(b"xqxqx", "big") | 5 << 56) in {r.context for r in tree.collect()}


def test_order_and_spelling_count(spark):
    # Made-up sentences; the held-out ones differ only in their words' order or in one word unseen in training.
    rows = [(i, "a cat sat on the mat. " * 3, False) for i in range(60)]
    rows += [(100, "A cat  sat on the\nmat.", True), (101, "mat. the on sat cat a", True),
             (102, "a cat sat on the cat.", True), (103, "a cat sat on the qxz.", True)]
    found = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
             .collect()}
    assert found[100].base_score == pytest.approx(found[101].base_score)
    assert found[100].score > found[101].score + 5
    assert found[102].base_score == pytest.approx(found[103].base_score)
    assert found[102].score > found[103].score + 3


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).count() == 0
