"""Phrase mining against a plain count of all phrases."""

import collections
import random
import re

import numpy as np

from quotehouse.llm.phrases import frequent_sequences, mine_phrases

SCHEMA = "lang string, text string, f long, word string"
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def plain_phrases(rows, least, longest, top):
    counts = collections.defaultdict(collections.Counter)
    for lang, text, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWER)):
            words = re.findall("[^ \t]+", piece)
            for length in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + length]) for i in range(len(words) - length + 1))
    result = []
    for lang, f in counts.items():
        n = sum(v for k, v in f.items() if len(k) == 1)
        candidates = {k: a for k, a in f.items() if len(k) > 1 and a >= least}
        absorbed = set()
        for longer, a in candidates.items():
            for length in range(2, len(longer)):
                for i in range(len(longer) - length + 1):
                    part = longer[i:i + length]
                    if 100 * a >= 50 * f[part]:
                        absorbed.add(part)
        scored = []
        for k, a in candidates.items():
            if k not in absorbed:
                score, _, left, right = min((10**6 * a * a // (f[k[:i]] * f[k[i:]]), i, f[k[:i]], f[k[i:]])
                                            for i in range(1, len(k)))
                scored.append((-score, -a, " ".join(k).encode(), left, right))
        result += [(lang, i, p.decode(), -a, left, right, n, -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def made_up_rows():
    rng = random.Random(5)
    words = ["the", "of", "The", "Été", "été", "a", "b", "c|d", "x" * 300]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", " "]
    rows = [(rng.choice(["en", "en", "en", "fr", None, "und"]),
             "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(60))), 1, "clash")
            for _ in range(150)]
    return rows + [("en", None, 1, None), (None, "", None, None), ("en", "... !?\r\n", 1, ""),
                   ("en", "New York Times " * 5000, 1, ""), *rows[:20]]


def test_phrases_equal_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    for least, longest, top in ((10, 3, 2000), (3, 4, 25)):
        got = sorted(tuple(r) for r in mine_phrases(docs, least, longest, top).collect())
        assert got == plain_phrases(rows, least, longest, top)
        assert got


def test_many_routes_give_the_same_phrases(spark, monkeypatch):
    import quotehouse.llm.phrases as phrases

    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    expected = sorted(mine_phrases(docs).collect())
    monkeypatch.setattr(phrases, "WORDS_PER_ROUTE", 500)
    assert sorted(mine_phrases(docs).collect()) == expected


def test_tables_without_words(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mine_phrases(spark.createDataFrame([("en", None, 1, "a")], SCHEMA)).collect() == []


def test_sort_counts_equal_sequences():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 6, (3, 4000)).astype(np.uint64)
    counts = rng.integers(1, 4, 4000)
    expected = collections.Counter()
    for column, n in zip(words.T.tolist(), counts.tolist()):
        expected[tuple(column)] += n
    places, totals = frequent_sequences(words, counts, 40)
    assert dict(zip(map(tuple, words[:, places].T.tolist()), totals.tolist())) == {k: n for k, n in expected.items() if n >= 40}
