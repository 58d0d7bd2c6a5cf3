"""Golden cases on small rows built here. All values are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from quotehouse.operators.batch import EmptyBatchError, market_totals, require_rows, row_count
from quotehouse.operators.latest import latest_per_key
from quotehouse.plans.warehouse import rewrite_audit, rows_of_run, runs_in_order, stored_by_run
from quotehouse.schema import DETAIL_COLUMNS, DETAIL_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from quotehouse.session import file_stamps, utc
from quotehouse.tables import catalog, history
from quotehouse.tables.compaction import append_rows
from quotehouse.tables.history import (
    publish,
    read_history,
    merge_latest,
    stage_upsert,
    upsert,
    write_history,
)

T1 = dt.datetime(2024, 1, 2, 0, 5, 0, 123456)
T2 = dt.datetime(2024, 1, 3, 0, 5, 0, 654321)
D1 = dt.date(2024, 1, 2)
D2 = dt.date(2024, 1, 3)


def quote(name, market, clpr, update, date=D1, **kw):
    row = dict(itmsNm=name, mrktCtg=market, clpr=clpr, vs=kw.get("vs", 0), fltRt=kw.get("fltRt", 0.0),
               mkp=kw.get("mkp", clpr), hipr=kw.get("hipr", clpr), lopr=kw.get("lopr", clpr),
               trqu=10, trPrc=10 * (clpr or 0), lstgStCnt=1000, mrktTotAmt=1000 * (clpr or 0),
               update=update, modified=None, basDt=date)
    return tuple(row[c] for c in DETAIL_COLUMNS)


def rows(spark, data):
    return spark.createDataFrame(data, DETAIL_SCHEMA)


def as_set(df, cols=("itmsNm", "mrktCtg", "basDt", "clpr", "update")):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


# ---------------------------------------------------------------- text parsing


# ---------------------------------------------------------------- newest row per key

def test_newest_row_cases(spark):
    data = [
        quote("corr", "KOSPI", 100, T1), quote("corr", "KOSPI", 110, T2),       # correction
        quote("stale", "KOSPI", 110, T2), quote("stale", "KOSPI", 100, T1),     # stale loses
        quote("replay", "KOSPI", 100, T1), quote("replay", "KOSPI", 100, T1),   # exact replay
        quote("tie", "KOSPI", 100, T2), quote("tie", "KOSPI", 120, T2),         # tie: greater wins
        quote("nullval", "KOSPI", 100, T1), quote("nullval", "KOSPI", None, T2),  # newer null wins
        quote("nullver", "KOSPI", 100, T1), quote("nullver", "KOSPI", 130, None),  # null version loses
        quote("two", "KOSPI", 100, T1), quote("two", "KOSDAQ", 90, T2),          # other market kept
        quote("A", "KOSPI", 100, T1, date=None), quote("B", "KOSPI", 200, T2, date=None),
        quote(None, "KOSPI", 1, T1), quote(None, "KOSPI", 2, T1),                 # null names group
    ]
    got = as_set(latest_per_key(rows(spark, data)))
    assert got == sorted([
        ("corr", "KOSPI", D1, 110, T2), ("stale", "KOSPI", D1, 110, T2),
        ("replay", "KOSPI", D1, 100, T1), ("tie", "KOSPI", D1, 120, T2),
        ("nullval", "KOSPI", D1, None, T2), ("nullver", "KOSPI", D1, 100, T1),
        ("two", "KOSPI", D1, 100, T1), ("two", "KOSDAQ", D1, 90, T2),
        ("A", "KOSPI", None, 100, T1), ("B", "KOSPI", None, 200, T2),
        (None, "KOSPI", D1, 2, T1),
    ], key=repr)


def test_newest_row_is_partial_aggregate_without_python(spark):
    df = rows(spark, [quote("a", "KOSPI", 1, T1)])
    plan = latest_per_key(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert "Python" not in plan and "BatchEval" not in plan


# ---------------------------------------------------------------- upsert properties

def _history(spark, scratch):
    target = os.path.join(scratch, "history")
    write_history(rows(spark, [
        quote("keep", "KOSPI", 100, T1, date=D1),
        quote("other", "KOSPI", 100, T1, date=D2),
        quote("corr", "KOSPI", 100, T1, date=D2),
        quote("stale", "KOSPI", 110, T2, date=D2),
        quote("A", "KOSPI", 100, T1, date=None),
    ]), target)
    return target


def _batch(spark):
    return rows(spark, [
        quote("corr", "KOSPI", 110, T2, date=D2),
        quote("stale", "KOSPI", 100, T1, date=D2),
        quote("new", "KOSPI", 200, T2, date=D2),
        quote("tie", "KOSPI", 100, T2, date=D2), quote("tie", "KOSPI", 120, T2, date=D2),
        quote("B", "KOSPI", 200, T2, date=None),
    ])


def test_upsert_cases_and_untouched_files(spark, scratch):
    target = _history(spark, scratch)
    before = {k: v for k, v in file_stamps(spark, target).items() if k.startswith("basDt=2024-01-02")}
    upsert(spark, _batch(spark), target)
    got = as_set(read_history(spark, target))
    assert got == sorted([
        ("keep", "KOSPI", D1, 100, T1), ("other", "KOSPI", D2, 100, T1),
        ("corr", "KOSPI", D2, 110, T2), ("stale", "KOSPI", D2, 110, T2),
        ("new", "KOSPI", D2, 200, T2), ("tie", "KOSPI", D2, 120, T2),
        ("A", "KOSPI", None, 100, T1), ("B", "KOSPI", None, 200, T2),
    ], key=repr)
    after = {k: v for k, v in file_stamps(spark, target).items() if k.startswith("basDt=2024-01-02")}
    assert before == after and before


def test_upsert_twice_equals_once_and_order_free(spark, scratch):
    once = _history(spark, os.path.join(scratch, "a"))
    upsert(spark, _batch(spark), once)
    twice = _history(spark, os.path.join(scratch, "b"))
    upsert(spark, _batch(spark), twice)
    upsert(spark, _batch(spark), twice)
    split = _history(spark, os.path.join(scratch, "c"))
    batch = _batch(spark)
    upsert(spark, batch.where(F.col("update") == F.lit(T2)), split)
    upsert(spark, batch.where(F.col("update") == F.lit(T1)), split)
    cols = DETAIL_COLUMNS
    a, b, c = (as_set(read_history(spark, p), cols) for p in (once, twice, split))
    assert a == b == c


def test_a_merge_shuffles_its_rows_once(spark, monkeypatch):
    stored = rows(spark, [quote(f"n{i}", "KOSPI", i, T1, date=d) for i in range(9) for d in (D1, D2, None)])
    batch = rows(spark, [quote(f"n{i % 12}", "KOSPI", i, T2, date=D1) for i in range(30)] + [quote(None, None, 1, None, date=None)] * 2)
    expected = as_set(latest_per_key(stored.unionByName(batch)))
    for task_rows in (history.TASK_ROWS, 4):
        monkeypatch.setattr(history, "TASK_ROWS", task_rows)
        merged = history.merge_whole(stored, batch, {D1: 30, None: 2})
        assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert as_set(merged) == expected and merged.count() == len(expected)


def test_late_rows_are_merged_without_shuffling_the_stored_ones(spark, scratch, monkeypatch):
    target, whole = _history(spark, os.path.join(scratch, "a")), _history(spark, os.path.join(scratch, "b"))
    late = rows(spark, [quote("corr", "KOSPI", 130, T2, date=D2), quote("late", "KOSPI", 1, T1, date=D2),
                        quote("stale", "KOSPI", 1, dt.datetime(2000, 1, 1), date=D2), quote(None, "KOSPI", 5, T2, date=None)])
    for path in (target, whole):
        upsert(spark, _batch(spark), path)
        # A repeated row that was appended later must still be collapsed.
        append_rows(_batch(spark).where(F.col("basDt").isNull()), path)
    monkeypatch.setattr(history, "LATE_BYTES", 0)
    assert history.late_dates(spark, target, {D2: 3, None: 1}) == [D2]
    upsert(spark, late, target)
    upsert(spark, late, target)
    assert history.late_dates(spark, target, {D2: 3, None: 1}) in ([D2, None], [None, D2])
    monkeypatch.setattr(history, "LATE_ROWS", 0)
    upsert(spark, late, whole)
    assert as_set(read_history(spark, target), DETAIL_COLUMNS) == as_set(read_history(spark, whole), DETAIL_COLUMNS)
    stored = history.merge_late(read_history(spark, target), late)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in stored and "broadcast" in stored


def test_empty_batch_changes_nothing(spark, scratch):
    target = _history(spark, scratch)
    before = file_stamps(spark, target)
    upsert(spark, _batch(spark).limit(0), target)
    assert file_stamps(spark, target) == before


def test_upsert_into_missing_target(spark, scratch):
    target = os.path.join(scratch, "absent")
    upsert(spark, _batch(spark), target)
    assert len(read_history(spark, target).collect()) == 5


def test_resume_after_partial_publish(spark, scratch):
    target = _history(spark, scratch)
    staged = stage_upsert(spark, _batch(spark), target, run_id="r1")
    publish(spark, staged, dates=[D2])
    upsert(spark, _batch(spark), target, run_id="r1")
    resumed = as_set(read_history(spark, target), DETAIL_COLUMNS)
    clean = _history(spark, os.path.join(scratch, "clean"))
    upsert(spark, _batch(spark), clean)
    assert resumed == as_set(read_history(spark, clean), DETAIL_COLUMNS)


def test_resume_keeps_rows_another_run_published(spark, scratch):
    target = _history(spark, scratch)
    stage_upsert(spark, _batch(spark), target, run_id="r1")
    other = _batch(spark).withColumn("itmsNm", F.lit("other run"))
    upsert(spark, other, target, run_id="r2")
    upsert(spark, _batch(spark), target, run_id="r1")
    clean = _history(spark, os.path.join(scratch, "clean"))
    upsert(spark, other.unionByName(_batch(spark)), clean)
    assert (as_set(read_history(spark, target), DETAIL_COLUMNS)
            == as_set(read_history(spark, clean), DETAIL_COLUMNS))


def test_merge_keeps_rows_whose_partition_value_needs_escaping(spark, scratch):
    target = os.path.join(scratch, "keyed")
    schema = "id int, seen int, part string"

    def merge(rows):
        merge_latest(spark, spark.createDataFrame(rows, schema), target, keys=["id"], order=["seen"],
                     partition_by="part")

    merge([(1, 1, "a:b"), (2, 1, ""), (3, 1, None), (4, 1, "50%"), (5, 1, "한 글")])
    merge([(1, 2, "a:b"), (6, 2, "a:b"), (7, 2, ""), (8, 2, "50%"), (9, 2, "한 글")])
    got = {tuple(r) for r in spark.read.schema(schema).parquet(target).select("id", "seen", "part").collect()}
    assert got == {(1, 2, "a:b"), (6, 2, "a:b"), (2, 1, None), (3, 1, None), (7, 2, None),
                   (4, 1, "50%"), (8, 2, "50%"), (5, 1, "한 글"), (9, 2, "한 글")}


def test_unreadable_history_is_not_taken_for_an_empty_one(spark, scratch):
    assert read_history(spark, os.path.join(scratch, "absent")).count() == 0
    with pytest.raises(Exception, match="(?i)scheme|filesystem"):
        read_history(spark, "nosuchscheme://bucket/history").count()


def test_slice_scan_prunes_partitions(spark, scratch):
    target = _history(spark, scratch)
    df = read_history(spark, target, start=D2, end=D2, markets=["KOSPI"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(basDt" in plan
    assert "PushedFilters: [IsNotNull(mrktCtg), EqualTo(mrktCtg,KOSPI)]" in plan


# ---------------------------------------------------------------- raw batches

def raw_rows(spark, data):
    return spark.createDataFrame([tuple(d.get(c) for c in RAW_COLUMNS) for d in data], RAW_SCHEMA)


RAW = [
    dict(request_date="20230102", basDt="20230102", srtnCd="000010", itmsNm="가나전자", mrktCtg="KOSPI",
         clpr="55500", vs="200", fltRt=".36", mkp="55300", hipr="56100", lopr="55200", trqu="10000",
         trPrc="555000000", lstgStCnt="6000000000", mrktTotAmt="333000000000000"),
    dict(request_date="20230102", basDt="20230102", srtnCd="000020", itmsNm='Alpha "A", Inc.',
         mrktCtg="KOSPI", clpr="12000", vs="-100", fltRt="-.83", mkp="12100", hipr="12200",
         lopr="11900", trqu="500", trPrc="6000000", lstgStCnt="1000000", mrktTotAmt="12000000000"),
    dict(request_date="20230102", basDt="20230102", srtnCd="000030", itmsNm="Beta", mrktCtg="KOSDAQ",
         clpr="3000", vs="0", fltRt="0", mkp="", hipr="", lopr="", trqu="0", trPrc="0",
         lstgStCnt="2000000", mrktTotAmt="6000000000"),
    dict(request_date="20230103", basDt="20230103", srtnCd="000010", itmsNm="가나전자", mrktCtg="KOSPI",
         clpr="55400", vs="-100", fltRt="-.18", mkp="55500", hipr="56000", lopr="54500", trqu="12000",
         trPrc="664800000", lstgStCnt="6000000000", mrktTotAmt="332400000000000"),
]


def test_market_totals(spark):
    got = market_totals(raw_rows(spark, RAW), utc(2025, 1, 1)).collect()
    table = sorted((r["mrktCtg"], r["basDt"], r["clpr"], r["mkp"], r["hipr"], r["lopr"]) for r in got)
    assert table == [
        ("KOSDAQ", dt.date(2023, 1, 2), 3000, None, None, None),
        ("KOSPI", dt.date(2023, 1, 2), 67500, 67400, 68300, 67100),
        ("KOSPI", dt.date(2023, 1, 3), 55400, 55500, 56000, 54500),
    ]
    assert row_count(raw_rows(spark, RAW)).first()["CNT"] == 4


def test_empty_guard_names_the_date(spark):
    empty = raw_rows(spark, RAW).where("request_date = '20991231'")
    with pytest.raises(EmptyBatchError, match="20991231"):
        require_rows(empty, "request date 20991231")


# ---------------------------------------------------------------- CSV round trips


# ---------------------------------------------------------------- envelopes

# Made-up API bodies for the classification cases.
BODIES = {
    "list": '{"response":{"body":{"items":{"item":[{"basDt":"20241213","clpr":405,"fltRt":0.0,'
            '"itmsNm":"\\ud55c"},{"basDt":"20241213","clpr":"7","fltRt":"-.5","itmsNm":"x"}]}}}}',
    "emptylist": '{"response":{"body":{"items":{"item":[]}}}}',
    "emptystr": '{"response":{"body":{"items":""}}}',
    "object": '{"response":{"body":{"items":{"item":{"basDt":"20241213"}}}}}',
    "nokey": '{"header":{}}',
    "html": "<html><body>500</body></html>",
    "truncated": '{"response":{"body":{"items":{"item":[{"basDt":"2024',
    "trailing": '{"response":{"body":{"items":{"item":[]}}}} junk',
}


# ---------------------------------------------------------------- load log and tables


def test_replace_table_keeps_old_rows_on_failure(spark, scratch):
    name = "t_replace_units"
    catalog.save_table(spark, rows(spark, [quote("old", "KOSPI", 1, T1)]), name,
                       os.path.join(scratch, name))
    failing = rows(spark, [quote("new", "KOSPI", 2, T2)]).withColumn(
        "clpr", F.expr("CAST(raise_error('stop') AS BIGINT)"))
    with pytest.raises(Exception):
        catalog.replace_table(spark, failing, name, scratch)
    assert [r["itmsNm"] for r in spark.table(name).collect()] == ["old"]
    catalog.replace_table(spark, rows(spark, [quote("new", "KOSPI", 2, T2)]), name, scratch)
    assert [r["itmsNm"] for r in spark.table(name).collect()] == ["new"]
    spark.sql(f"DROP TABLE {name}")


def test_name_estimates_large_and_small_groups(spark):
    from quotehouse.operators.profiles import approx_names_per_market_day

    # Made-up names: one market-day with 60,000 distinct names (each twice), one with 73.
    big = spark.range(120_000).select(
        F.lit("KOSPI").alias("mrktCtg"), F.lit(D1).alias("basDt"),
        F.concat(F.lit("n"), (F.col("id") % 60_000).cast("string")).alias("itmsNm"))
    small = spark.range(200).select(
        F.lit("KONEX").alias("mrktCtg"), F.lit(D1).alias("basDt"),
        F.concat(F.lit("s"), (F.col("id") % 73).cast("string")).alias("itmsNm"))
    got = {r["mrktCtg"]: r["n_names_est"]
           for r in approx_names_per_market_day(big.unionByName(small)).collect()}
    assert got["KONEX"] == 73.0
    assert abs(got["KOSPI"] - 60_000) <= 0.05 * 60_000


def test_history_layout_by_date_and_sorted_files(spark, scratch):
    from quotehouse.session import list_children

    data = [quote(f"n{i % 7}", ["KOSPI", "KOSDAQ", "KONEX"][i % 3], i + 1, T1,
                  date=[D1, D2, None][i % 3]) for i in range(60)]
    target = os.path.join(scratch, "history")
    write_history(rows(spark, data), target)
    folders = [n for n in list_children(spark, target) if n.startswith("basDt=")]
    assert sorted(folders) == ["basDt=2024-01-02", "basDt=2024-01-03",
                               "basDt=__HIVE_DEFAULT_PARTITION__"]
    for folder in folders:
        for name in os.listdir(os.path.join(target, folder)):
            if name.endswith(".parquet"):
                keys = [(r["mrktCtg"], r["itmsNm"]) for r in
                        spark.read.parquet(os.path.join(target, folder, name)).collect()]
                assert keys == sorted(keys)
    assert len(read_history(spark, target).collect()) == 60

    # A merge republishes its dates from staging; their files must stay sorted.
    more = [quote(f"m{i % 5}", ["KOSDAQ", "KOSPI"][i % 2], i + 100, T2, date=D2) for i in range(40)]
    upsert(spark, rows(spark, more), target)
    folder = os.path.join(target, "basDt=2024-01-03")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            keys = [(r["mrktCtg"], r["itmsNm"]) for r in
                    spark.read.parquet(os.path.join(folder, name)).collect()]
            assert keys == sorted(keys)


def _write_text(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


HEADER = ",".join(DETAIL_COLUMNS)
LINE = "가나전자,KOSPI,55500,200,0.36,55300,56100,55200,10000,555000000,6000000000," \
       "333000000000000,2024-01-02T09:00:00.123456+09:00,,2024-01-02"


def test_layout_without_adaptive_execution(spark, scratch):
    data = [quote(f"n{i}", "KOSPI", i + 1, T1, date=[D1, D2][i % 2]) for i in range(20)]
    target = os.path.join(scratch, "history")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_history(rows(spark, data), target)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(read_history(spark, target).collect()) == 20


def test_partitioned_replace_refuses_to_drop_dates(spark, scratch):
    from quotehouse.tables.history import replace_partitioned

    target = _history(spark, scratch)
    before = file_stamps(spark, target)
    only_d1 = rows(spark, [quote("keep", "KOSPI", 101, T2, date=D1)])
    with pytest.raises(ValueError, match="drops stored dates"):
        replace_partitioned(spark, only_d1, target)
    assert file_stamps(spark, target) == before
    rebuilt = latest_per_key(read_history(spark, target).unionByName(only_d1))
    replace_partitioned(spark, rebuilt, target)
    got = as_set(read_history(spark, target))
    assert ("keep", "KOSPI", D1, 101, T2) in got and len(got) == 5


def test_as_of_ignores_later_versions_and_unstamped_rows(spark, scratch):
    from quotehouse.plans.reports import history_as_of

    folder = os.path.join(scratch, "tables")
    history = [quote("a", "KOSPI", 100, T1), quote("b", "KOSPI", 50, T1)]
    batches = [quote("a", "KOSPI", 110, T2), quote("b", "KOSPI", 60, None)]
    rows(spark, history).write.parquet(os.path.join(folder, "quote_history.parquet"))
    rows(spark, batches).write.parquet(os.path.join(folder, "quote_batches.parquet"))
    at_t1 = history_as_of(spark, folder, as_of=dt.datetime(2024, 1, 2, 12, tzinfo=dt.timezone.utc))
    assert as_set(at_t1) == sorted([("a", "KOSPI", D1, 100, T1), ("b", "KOSPI", D1, 50, T1)], key=repr)
    at_t2 = history_as_of(spark, folder, as_of=dt.datetime(2024, 1, 4, tzinfo=dt.timezone.utc))
    assert as_set(at_t2) == sorted([("a", "KOSPI", D1, 110, T2), ("b", "KOSPI", D1, 50, T1)], key=repr)


def test_rewrite_audit_counts_only_the_dates_of_each_run(spark, scratch):
    one = rows(spark, [quote("a", "KOSPI", 1, T1), quote("a", "KOSPI", 1, T1), quote("b", "KOSPI", 1, T1, D2)])
    runs = rows(spark, [quote("a", "KOSPI", 2, T2), quote("c", "KOSPI", 3, T2), quote("d", "KOSPI", 4, None, None)])
    one.write.parquet(os.path.join(scratch, "quote_history.parquet"))
    runs.write.parquet(os.path.join(scratch, "quote_batches.parquet"))
    got = {tuple(r) for r in rewrite_audit(spark, scratch).collect()}
    assert got == {(T2, D1, 2, 2), (None, None, 0, 1)}


def test_runs_in_a_repeated_clock_hour_stay_apart(spark):
    # 05:30 and 06:30 UTC are both 01:30 in New York on the night the clocks go back.
    stamps = [dt.datetime(2024, 11, 3, 5, 30), dt.datetime(2024, 11, 3, 6, 30)]
    batch = rows(spark, [quote("a", "KOSPI", i, t) for i, t in enumerate(stamps)])
    assert [rows_of_run(batch, s).first()["clpr"] for s, _ in runs_in_order(batch)] == [0, 1]


def test_a_run_is_read_without_the_other_runs(spark, scratch):
    path = os.path.join(scratch, "runs")
    stored = stored_by_run(rows(spark, [quote("a", "KOSPI", 1, T1), quote("b", "KOSPI", 2, T2), quote("c", "KOSPI", 3, None)]), path)
    # Without its folder, the run of T2 can't be read any more; the others don't need it.
    first, second, unstamped = [s for s, _ in runs_in_order(stored)]
    os.rename(f"{path}/run={second}", f"{scratch}/moved")
    assert [[r["clpr"] for r in rows_of_run(stored, s).collect()] for s in (first, unstamped)] == [[1], [3]]
    assert rows_of_run(stored, None).columns == DETAIL_COLUMNS


def test_rewrite_audit_follows_a_date_through_its_runs(spark, scratch):
    rows(spark, [quote("a", "KOSPI", 1, T1, D2)]).write.parquet(os.path.join(scratch, "quote_history.parquet"))
    runs = [quote("a", "KOSPI", 2, T1), quote("b", "KOSPI", 2, T2), quote("a", "KOSPI", 3, T2), quote("c", "KOSPI", 3, None), quote("c", "KOSPI", 3, None, D2)]
    rows(spark, runs).write.parquet(os.path.join(scratch, "quote_batches.parquet"))
    got = {tuple(r) for r in rewrite_audit(spark, scratch).collect()}
    assert got == {(T1, D1, 0, 1), (T2, D1, 1, 2), (None, D1, 2, 3), (None, D2, 1, 2)}
