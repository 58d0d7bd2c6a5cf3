"""The mix: its schedule against counting, its targets against the sources' sizes."""

import numpy as np

from quotehouse.llm.mixing import (document_sizes, mix, mix_documents, ranks, reverse_bits, schedule, source_targets,
                                   water_fill)


def test_ranks_equal_counting():
    slots = np.arange(64)
    points = reverse_bits(slots, 6)
    for low in (0, 1, 17, 40, 64):
        expected = [int((points[:i] < low).sum()) for i in slots]
        assert ranks(slots, 6, np.full(64, low)).tolist() == expected


def test_schedule_is_even(spark):
    rows = schedule(spark, [40, 0, 10, 50]).orderBy("slot").collect()
    for n, blocks in enumerate([40, 0, 10, 50]):
        assert [r.block for r in rows if r.number == n] == list(range(blocks))
    for end in range(10, 100, 10):
        assert abs(sum(r.number == 0 for r in rows[:end]) - 0.4 * end) <= 3


def test_water_fill():
    assert water_fill([10, 10, 100], [5, 2, 1], 180) == [20, 20, 140]
    assert water_fill([0, 100], [5, 2], 150) == [0, 150]
    assert water_fill([], [], 0) == []


def rows_of(spark):
    rows = [(i, " \n".join(["w"] * (i % 90)), "abc"[i % 3] if i % 11 else None, "x") for i in range(600)]
    return spark.createDataFrame(rows + [(1000, None, "a", "x"), (1001, "w " * 9000, "c", "x")],
                                 "doc_id long, text string, source string, number string")


def test_targets_are_met(spark):
    sizes = document_sizes(rows_of(spark))
    targets = source_targets(sizes)
    size = {r.doc_id: r.size for r in sizes.collect()}
    pieces = mix(sizes, targets, block_words=64).collect()
    assert sorted(map(tuple, pieces)) == sorted(map(tuple, mix(sizes.repartition(5), targets, 64).collect()))
    for t in targets.collect():
        assert t.words <= 2 * t.source_size
        assert sum(p.n_words for p in pieces if p.number == t.number) == t.words
    taken = {}
    for p in pieces:
        seen = taken.setdefault((p.doc_id, p["pass"]), set())
        new = set(range(p.first_word, p.first_word + p.n_words))
        assert not seen & new and max(new) < size[p.doc_id]
        seen |= new
    slots = {}
    for p in pieces:
        slots[p.slot] = slots.get(p.slot, 0) + p.n_words
    assert max(slots.values()) == 64


def test_documents_of_the_mix(spark):
    docs = rows_of(spark)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    words = {r.source: r.words for r in source_targets(document_sizes(docs)).collect()}
    largest = {"a": 89, "b": 89, "c": 9000, None: 89}
    whole, found = {(r.doc_id, r.text) for r in docs.collect()}, {}
    for r in mixed.collect():
        assert (r.doc_id, r.text) in whole
        found[r.source] = found.get(r.source, 0) + len(r.text.split())
    assert found.keys() == words.keys()
    assert all(abs(found[s] - words[s]) <= largest[s] / 2 for s in words)
    assert mix_documents(docs.limit(0)).count() == 0


def test_small_sources_and_rows_without_id(spark):
    rows = [(None if i % 2 else i, f"w{i} " * 50 + "end", f"s{i:02}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_documents(docs).collect()
    assert {(r.doc_id, r.text, r.source) for r in mixed} == set(rows)
