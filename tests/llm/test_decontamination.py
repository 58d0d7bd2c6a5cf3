"""Benchmark passages planted in made-up documents, whole, edited and in part."""

import random
import time

from quotehouse.llm.decontamination import drop_contaminated, find_passages

RNG = random.Random(8)
SYLLABLES = ["the ", "er", "an", "tion ", "in", "ou", "st ", "é", "re", "of "]


def prose(n):
    return " ".join("".join(RNG.choices(SYLLABLES, k=n)).split())


def test_planted_passages_are_found(spark):
    items = [(i, prose(40 + 5 * i)) for i in range(12)] + [(50, None), (51, ""), (52, "the"), (53, prose(900))]
    rows, planted = [], {}
    for i in range(60):
        text, item = prose(300), items[i % 12]
        if i % 3 == 0:
            passage = item[1]
            if i % 2:  # a few characters changed, dropped and added, other case and spacing
                letters = list(passage)
                for _ in range(len(letters) // 40):
                    letters[RNG.randrange(len(letters))] = RNG.choice(["", "x", "qq"])
                passage = "".join(letters).upper().replace("É", "é").replace(" ", " \n")
            planted[i] = (item[0], len(text) + 1, len(text) + 1 + len(passage))
            text = f"{text} {passage} {prose(200)}"
        rows.append((i, text, 5))
    rows += [(100, items[-1][1][1000:1500], 5), (101, None, 5), (102, "", 5), (103, prose(60_000), 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string")
    found = {}
    for r in find_passages(docs.repartition(3), benchmark).collect():
        found.setdefault(r.doc_id, []).append((r.item_id, r.start, r.end))
    assert found.pop(100)[0][0] == 53
    assert set(found) == set(planted)
    for i, (item, start, end) in planted.items():
        assert len(found[i]) == 1 and found[i][0][0] == item
        assert abs(found[i][0][1] - start) <= 4 and abs(found[i][0][2] - end) <= 4
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - set(planted) - {100}


def test_excerpts_are_found(spark):
    rng = random.Random(4)
    items = [(i, "".join(rng.choices("abcdefghijklmnop ", k=n)).strip()) for i, n in enumerate((150, 240, 400, 1000))]
    # Made-up leaks: excerpts of 125 bytes from every part of each item.
    docs = [(1000 * i + first, f"{prose(80)} {text[first:first + 125]} {prose(80)}")
            for i, text in items for first in range(0, len(text) - 125, 23)]
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i // 1000) for i, _ in docs}


def test_ruled_lines_cost_no_more_than_text(spark):
    """A made-up item with ruled lines, against a million dashes and against its own text."""
    item = f"{'-' * 120}\nThe quick survey of seven rivers took most of the year, said the report.\n{'=-' * 60}"
    docs = spark.createDataFrame([(1, "-" * 1_000_000), (2, "=-" * 500_000), (3, f"{'-' * 5000} {item} {'-' * 5000}")],
                                 "doc_id long, text string")
    begun = time.monotonic()
    found = find_passages(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r.doc_id for r in found} == {3} and time.monotonic() - begun < 30


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, none).count() == 0
    assert drop_contaminated(docs, none).count() == 1
    assert find_passages(docs.limit(0), spark.createDataFrame([(1, "some text here")], none.schema)).count() == 0
