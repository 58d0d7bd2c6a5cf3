"""Near-duplicate groups against all pairs compared one by one."""

import random

import pytest

import corpus_pipeline
from quotehouse.llm.components import connected_components
from quotehouse.llm.near_duplicates import keep_one_of_each_group, least_matches, near_duplicate_groups


def shingles(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
             .translate({c: " " for c in range(9, 14)}).split(" ") if w]
    if not words:
        return frozenset()
    if len(words) < 5:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                a_, b_ = sorted((root(a), root(b)))
                group[b_] = a_
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def made_up_rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(4000)]
    passage = rng.choices(vocabulary, k=60)
    rows, next_id = [], 1000
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([6, 40, 150, 600]))
        if rng.random() < 0.4:
            base[3:3] = passage
        for _ in range(rng.choice([1, 1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((next_id, rng.choice([" ", "\n", "\t "]).join(copy).replace("w1", "W1")))
            next_id -= 1
    return rows + [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE  two"), (6, "two one"),
                   (7, "á b c"), (8, "Á b c"), (9, "x " * 30000)]


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, family string")
    found = {r[0]: tuple(r[1:]) for r in near_duplicate_groups(docs.repartition(3)).collect()}
    assert found == brute_force(rows)


def test_large_family_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("quotehouse.llm.near_duplicates.BLOCK_SHINGLES", 2000)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: tuple(r[1:]) for r in near_duplicate_groups(docs).collect()}
    assert found == brute_force(rows)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).count() == 0
    twice = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")],
                                  "doc_id long, text string")
    assert sorted(map(tuple, near_duplicate_groups(twice).fillna(-1).collect())) == [
        (-1, 2, 1, False), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    assert [r.doc_id for r in keep_one_of_each_group(twice.where("doc_id is not null")).collect()] == [1, 1]


def test_similarity_is_a_parameter(spark):
    words = [f"w{i}" for i in range(104)]
    # Two changed words take ten of 100 shingles: 90 of 110 are shared, a similarity of 0.82.
    copy = [*words[:30], "x", *words[31:70], "y", *words[71:]]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy))], "doc_id long, text string")
    assert keep_one_of_each_group(docs, percent=85).count() == 2
    assert corpus_pipeline.near_duplicates(spark, docs, "").count() == 1
    assert least_matches(85) == 40 > least_matches(80)


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(i, i + 1) for i in range(40)] + [(90, 80), (70, 80), (5, 5)]])
def test_components(spark, edges):
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    nodes = {x for e in edges for x in e}
    assert found == {x: (x if len(edges) < 2 else 0 if x <= 40 else 70) for x in nodes}


def test_groups_of_one_large_family_stay_apart(spark, monkeypatch):
    monkeypatch.setattr("quotehouse.llm.near_duplicates.BLOCK_SHINGLES", 3000)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(130)]
    # Chains of texts that drift apart: neighbours are linked, and the two chains share most of their words.
    rows, chains = [], [list(words), [*words[:100], *(f"v{i}" for i in range(30))]]
    for i in range(90):
        chain = chains[i % 3 == 0]
        chain[rng.randrange(90)] = f"x{i}"
        rows.append((rng.randrange(10**6) * 100 + i, " ".join(chain)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: tuple(r[1:]) for r in near_duplicate_groups(docs).collect()}
    assert found == brute_force(rows)
    assert 1 < len({r[1] for r in found.values()}) < len(rows)
