"""The quality classifier on made-up texts, and on labels it hasn't seen."""

import numpy as np
import pytest

from quotehouse.llm.quality_classifier import (FEATURES, descend, document_scores, fit_quality, ngrams, scaled,
                                               score_quality)
from tests.support import data_dir


def test_held_out_accuracy(spark):
    rows = document_scores(spark, data_dir("sf0.1"))
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet").select("doc_id", "quality")
    seen = rows.where("held_out").join(labels, "doc_id").toPandas()
    assert rows.count() == 10_000 and len(seen) > 800
    good = seen[seen.quality == 1].predicted
    bad = seen[seen.quality == 0].predicted
    assert good.mean() > 0.98 and bad.mean() < 0.04
    assert seen.score.between(0, 1).all()


# Made-up texts: words for the good ones, marks for the bad ones.
GOOD = ["the river rose and fell with the rain", "a quiet street in the old town", "she read the letter twice"]
BAD = ["$$$ win ### now", "### $$$ ### cheap", "now now now now $$$"]


def labelled(spark, n=40):
    docs = [(i, f"{(GOOD if i % 2 else BAD)[i % 3]} {i}", "clash", 0.5) for i in range(n)]
    return (spark.createDataFrame(docs, "doc_id long, text string, good string, quality_score double"),
            spark.createDataFrame([(i, i % 2) for i in range(n)], "doc_id long, quality int"))


def test_odd_rows(spark):
    docs, labels = labelled(spark)
    odd = spark.createDataFrame([(None, 1), (1, None), (10_000, 1), (3, 1), (3, 1)], "doc_id long, quality int")
    model = fit_quality(docs, labels.union(odd))
    more = spark.createDataFrame([(None, None, None, None), (100, "", "", 1.0), (101, "$$$ " * 1_500_000, "", 1.0),
                                  (1, GOOD[1], "", 1.0), (1, GOOD[1], "", 1.0)], docs.schema)
    scored = score_quality(docs.union(more), model)
    assert scored.columns == docs.columns
    rows = scored.collect()
    assert len(rows) == 45 and all(0 <= r.quality_score <= 1 for r in rows)
    by_id = {r.doc_id: r.quality_score for r in rows}
    assert by_id[None] == by_id[100]
    assert by_id[101] < 0.5 < by_id[1]
    assert all((by_id[i] > 0.5) == (i % 2 == 1) for i in range(40) if i != 1)
    assert score_quality(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("where, share", [("quality = 1", 21 / 22), ("quality = 5", 0.5)])
def test_labels_of_one_kind_or_none(spark, where, share):
    docs, labels = labelled(spark)
    scores = {r.quality_score for r in score_quality(docs, fit_quality(docs, labels.where(where))).collect()}
    assert len(scores) == 1 and scores.pop() == pytest.approx(share)


def test_ngrams_of_blocks_cover_the_whole_text(monkeypatch):
    text = ("ab cd ef gh " * 50 + "zz").encode()
    whole = set(ngrams(text).tolist())
    monkeypatch.setattr("quotehouse.llm.quality_classifier._BLOCK", 64)
    bytes_only = {"WORD_RUNS": (), "DITTO_RUNS": ()}
    for name, value in bytes_only.items():
        monkeypatch.setattr(f"quotehouse.llm.quality_classifier.{name}", value)
    parts = set(ngrams(text).tolist())
    assert parts <= whole and len(parts) > 20


def test_descent_reaches_the_optimum():
    """No small change of the weights lowers the regularised hinge loss."""
    rng = np.random.default_rng(1)
    rows = [np.sort(rng.choice(30, 8, replace=False)).astype(np.uint16) for _ in range(60)]
    good = np.array([r[0] < 3 for r in rows])
    scale = rng.normal(size=FEATURES)
    weights = descend(rows, good, scale, passes=400)
    limits = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))

    def loss(w):
        margins = np.array([w[r] @ scaled(r, scale) + w[-1] for r in rows]) * np.where(good, 1, -1)
        return w @ w / 2 + (limits * np.maximum(0, 1 - margins)).sum()

    best = loss(weights)
    for _ in range(300):
        change = np.zeros(FEATURES + 1)
        change[:30], change[-1] = rng.normal(size=30) * 0.01, rng.normal() * 0.01
        assert loss(weights + change) >= best - 1e-6
