"""Properties checked on random small rows built here (all values made up)."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotehouse.operators.latest import latest_per_key
from quotehouse.schema import DETAIL_COLUMNS, DETAIL_SCHEMA, KEY_COLUMNS, PREFERENCE_ORDER
from quotehouse.tables.history import read_history, upsert, write_history

STAMPS = [None, dt.datetime(2024, 1, 2, 0, 5), dt.datetime(2024, 1, 3, 0, 5)]
DATES = [None, dt.date(2024, 1, 2), dt.date(2024, 1, 3)]

row = st.fixed_dictionaries({
    "itmsNm": st.sampled_from([None, "a", "b"]),
    "mrktCtg": st.sampled_from(["KOSPI", "KOSDAQ"]),
    "clpr": st.sampled_from([None, 1, 2]),
    "vs": st.sampled_from([None, -1, 0]),
    "fltRt": st.sampled_from([None, 0.5]),
    "update": st.sampled_from(STAMPS),
    "basDt": st.sampled_from(DATES),
})


def as_tuple(d):
    full = dict(mkp=None, hipr=None, lopr=None, trqu=1, trPrc=1, lstgStCnt=1, mrktTotAmt=1,
                modified=None, **d)
    return tuple(full[c] for c in DETAIL_COLUMNS)


def brute_force(rows):
    """Newest row per key by direct comparison: greatest first, nulls lowest."""
    idx = {c: i for i, c in enumerate(DETAIL_COLUMNS)}

    def rank(r):
        return tuple((r[idx[c]] is not None, r[idx[c]] if r[idx[c]] is not None else 0)
                     for c in PREFERENCE_ORDER)

    best = {}
    for r in rows:
        key = tuple(r[idx[k]] for k in KEY_COLUMNS)
        if key not in best or rank(r) > rank(best[key]):
            best[key] = r
    return sorted(best.values(), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=14))
def test_newest_row_matches_brute_force(spark, data):
    rows = [as_tuple(d) for d in data]
    got = sorted((tuple(r) for r in latest_per_key(spark.createDataFrame(rows, DETAIL_SCHEMA)).collect()),
                 key=repr)
    assert got == brute_force(rows)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=8), st.lists(row, min_size=1, max_size=8))
def test_upsert_matches_brute_force(spark, scratch, stored, batch):
    target = os.path.join(scratch, f"h{abs(hash((repr(stored), repr(batch))))}")
    stored_rows = [as_tuple(d) for d in stored]
    batch_rows = [as_tuple(d) for d in batch]
    write_history(spark.createDataFrame(stored_rows, DETAIL_SCHEMA), target)
    upsert(spark, spark.createDataFrame(batch_rows, DETAIL_SCHEMA), target)
    got = sorted((tuple(r) for r in read_history(spark, target).collect()), key=repr)
    touched = {r[DETAIL_COLUMNS.index("basDt")] for r in batch_rows}
    kept = [r for r in stored_rows if r[DETAIL_COLUMNS.index("basDt")] not in touched]
    merged = brute_force([r for r in stored_rows if r not in kept] + batch_rows)
    assert got == sorted(kept + merged, key=repr)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=8), st.lists(row, min_size=2, max_size=10),
       st.integers(min_value=1, max_value=9))
def test_split_batches_merge_in_any_order(spark, scratch, stored, batch, cut):
    stored_df = spark.createDataFrame([as_tuple(d) for d in stored], DETAIL_SCHEMA)
    rows = [as_tuple(d) for d in batch]
    first = spark.createDataFrame(rows[:cut], DETAIL_SCHEMA)
    second = spark.createDataFrame(rows[cut:], DETAIL_SCHEMA)
    tag = abs(hash((repr(stored), repr(batch), cut)))
    results = []
    for name, parts in (("once", [first.unionByName(second)]), ("ab", [first, second]),
                        ("ba", [second, first])):
        target = os.path.join(scratch, f"{name}{tag}")
        write_history(stored_df, target)
        for part in parts:
            upsert(spark, part, target)
        results.append(sorted((tuple(r) for r in read_history(spark, target).collect()), key=repr))
    assert results[0] == results[1] == results[2]
