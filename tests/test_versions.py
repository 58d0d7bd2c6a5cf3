"""Kept versions, withdrawn runs and joined files of the stored history."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quotehouse.plans import warehouse
from quotehouse.schema import DETAIL_COLUMNS, DETAIL_SCHEMA
from quotehouse.session import file_stamps, list_children, move, read_table, utc
from quotehouse.tables import history as history_table
from quotehouse.tables.compaction import append_rows, date_files, join_files
from quotehouse.tables.history import read_history, recover, replaced_root, upsert, write_history
from quotehouse.tables.versions import VersionedHistory, late_root
from tests.support import data_dir, diff, duck_rows, same_rows, spark_rows


def quotes(spark, rows):
    """Made-up quotes of (name, close, update day, date day)."""
    stamps = [(n, "KOSPI", c, None if u is None else utc(2025, 1, u), None if d is None else dt.date(2024, 5, d))
              for n, c, u, d in rows]
    df = spark.createDataFrame(stamps, "itmsNm string, mrktCtg string, clpr long, `update` timestamp, basDt date")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in DETAIL_SCHEMA.fields]).select(*DETAIL_COLUMNS)


def closes(df):
    return sorted((r.itmsNm, r.clpr) for r in df.collect())


def test_versions_stay_readable_until_they_expire(spark, scratch):
    target = os.path.join(scratch, "history")
    write_history(quotes(spark, [("a", 1, 1, 1), ("b", 1, 1, 2)]), target)
    history = VersionedHistory(spark, target)
    history.merge(quotes(spark, [("a", 2, 2, 1)]), utc(2025, 1, 2))
    history.merge(quotes(spark, [("c", 3, 3, 3)]), utc(2025, 1, 3))
    history.merge(quotes(spark, []), utc(2025, 1, 4))
    history.merge(quotes(spark, [("a", 5, 5, 1)]), utc(2025, 1, 5))
    found = [(v.made_at and v.made_at.day, closes(history.read(v))) for v in history.versions()]
    assert found == [(None, [("a", 1), ("b", 1)]), (2, [("a", 2), ("b", 1)]), (3, [("a", 2), ("b", 1), ("c", 3)]),
                     (4, [("a", 2), ("b", 1), ("c", 3)]), (5, [("a", 5), ("b", 1), ("c", 3)])]
    with pytest.raises(ValueError):
        history.merge(quotes(spark, []), utc(2025, 1, 5))
    # Another process finds the same versions, but deletes nothing that it didn't make.
    other = VersionedHistory(spark, target)
    assert other.versions() == history.versions()
    assert len(other.expire(utc(2025, 1, 6), dt.timedelta(days=3))) == 1 and len(other.versions()) == 5
    assert history.expire(utc(2025, 1, 6), dt.timedelta(days=3)) == []
    assert [(v.made_at.day, closes(history.read(v))) for v in history.versions()] == found[1:]
    assert history.expire(utc(2026, 1, 1), dt.timedelta(days=3)) == []
    assert [closes(history.read(v)) for v in history.versions()] == [found[-1][1]]


def test_late_rows_leave_their_dates_alone_until_many_have_gathered(spark, scratch, monkeypatch):
    monkeypatch.setattr(history_table, "LATE_BYTES", 0)
    monkeypatch.setattr(history_table, "LATE_ROWS", 4)
    target = os.path.join(scratch, "history")
    write_history(quotes(spark, [("a", 1, 1, 1), ("a", 1, 1, 1), ("b", 1, 1, 2)]), target)
    history = VersionedHistory(spark, target)
    history.merge(quotes(spark, [("c", 1, 2, 1), ("c", 1, 2, 2)]), utc(2025, 1, 2))
    stamps = file_stamps(spark, target)
    # One newer row, one older than the stored one, one of a new name, and one of a new date.
    history.merge(quotes(spark, [("a", 3, 3, 1), ("b", 9, None, 2), ("d", 3, 3, 2), ("e", 3, 3, 3)]), utc(2025, 1, 3))
    assert stamps.items() <= file_stamps(spark, target).items()
    history.merge(quotes(spark, [("a", 4, 4, 1)]), utc(2025, 1, 4))
    assert stamps.items() <= file_stamps(spark, target).items()
    history.merge(quotes(spark, [("c", 5, 5, 2)]), utc(2025, 1, 5))
    expected = [[("a", 1), ("a", 1), ("b", 1)], [("a", 1), ("b", 1), ("c", 1), ("c", 1)],
                [("a", 3), ("b", 1), ("c", 1), ("c", 1), ("d", 3), ("e", 3)],
                [("a", 4), ("b", 1), ("c", 1), ("c", 1), ("d", 3), ("e", 3)],
                [("a", 4), ("b", 1), ("c", 1), ("c", 5), ("d", 3), ("e", 3)]]
    for reader in (history, VersionedHistory(spark, target)):
        assert [closes(reader.read(v)) for v in reader.versions()] == expected
    assert closes(read_history(spark, target)) == expected[-1] and len(list_children(spark, late_root(target))) == 3
    history.merge(quotes(spark, [("a", 6, 6, 2)]), utc(2025, 1, 6), settle=True)
    assert closes(read_history(spark, target)) == sorted([*expected[-1], ("a", 6)])
    history.expire(utc(2025, 1, 9), dt.timedelta(days=3))
    assert [closes(history.read(v)) for v in history.versions()] == [expected[-1], sorted([*expected[-1], ("a", 6)])]
    assert not [n for n in list_children(spark, late_root(target)) if n.startswith("at-")]


def test_a_date_moved_away_by_a_stopped_run_comes_back(spark, scratch):
    target = os.path.join(scratch, "history")
    write_history(quotes(spark, [("a", 1, 1, 1), ("b", 1, 1, 2)]), target)
    move(spark, f"{target}/basDt=2024-05-01", f"{replaced_root(target)}/unfinished-x/basDt=2024-05-01")
    assert closes(read_history(spark, target)) == [("b", 1)]
    upsert(spark, quotes(spark, [("c", 1, 2, 1)]), target)
    assert closes(read_history(spark, target)) == [("a", 1), ("b", 1), ("c", 1)]
    recover(spark, target)
    assert closes(read_history(spark, target)) == [("a", 1), ("b", 1), ("c", 1)]


def test_joined_files_keep_every_row(spark, scratch):
    target = os.path.join(scratch, "history")
    write_history(quotes(spark, [("a", 1, 1, 1), ("x", 1, 1, 9)]), target)
    for day in range(1, 6):
        append_rows(quotes(spark, [("b", 7, 1, 1), ("b", 7, 1, 1), ("a", day, None, None)]), target)
    rows, untouched = closes(read_history(spark, target)), file_stamps(spark, f"{target}/basDt=2024-05-09")
    assert {r.basDt: r.files for r in date_files(spark, target).collect()}[dt.date(2024, 5, 1)] == 6
    assert set(join_files(spark, target)) == {dt.date(2024, 5, 1), None}
    assert closes(read_history(spark, target)) == rows and len(rows) == 17
    assert {r.files for r in date_files(spark, target).collect()} == {1}
    assert file_stamps(spark, f"{target}/basDt=2024-05-09") == untouched
    assert join_files(spark, target) == []
    # A date of many rows may have several files.
    append_rows(quotes(spark, [("c", 1, 1, 1)]), target)
    join_files(spark, target, rows_per_file=4)
    files = {r.basDt: (r.n_rows, r.files) for r in date_files(spark, target).collect()}
    assert files[dt.date(2024, 5, 1)][0] == 12 and 1 <= files[dt.date(2024, 5, 1)][1] <= 4


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_withdrawn_run(spark, scale):
    tables = data_dir(scale)
    got, expected = spark_rows(warehouse.withdrawn_run(spark, tables)), duck_rows(tables, warehouse.WITHDRAWN_RUN_SQL)
    assert same_rows(got, expected), diff(got, expected)


def test_file_and_version_reports(spark, scratch):
    # The rows of the newest runs, and those without a stamp.
    tables = scratch
    batches = read_table(spark, data_dir("sf0.001"), "quote_batches")
    stamps = sorted(r[0] for r in batches.select("update").distinct().collect() if r[0])[-9:]
    batches.where(F.col("update").isin(stamps) | F.col("update").isNull()).write.parquet(f"{tables}/quote_batches.parquet")
    read_table(spark, data_dir("sf0.001"), "quote_history").write.parquet(f"{tables}/quote_history.parquet")
    files = warehouse.joined_files(spark, tables).collect()
    got, expected = [tuple(r)[:4] for r in files], duck_rows(tables, warehouse.JOINED_ROWS_SQL)
    assert same_rows(got, expected), diff(got, expected)
    assert all(r.files_after == 1 and r.files_before >= r.n_runs for r in files)

    versions = sorted(warehouse.kept_versions(spark, tables).collect(), key=lambda r: (r.replaced_at is None, r.replaced_at))
    (n, total), = duck_rows(tables, f"SELECT count(*), sum(clpr) FROM ({warehouse.UPSERT_RESULT_SQL})")
    assert (versions[-1].n_rows, versions[-1].total_clpr) == (n, total)
    now = versions[-1].version_ts
    assert all(a.replaced_at == b.version_ts and now - a.replaced_at <= dt.timedelta(days=30)
               for a, b in zip(versions, versions[1:]))
    assert len(versions) > 2


def test_names_have_a_bloom_filter(spark, scratch):
    """A name that isn't stored, but lies between stored ones, reads no row."""
    target = os.path.join(scratch, "names")
    spark.conf.set("parquet.enable.dictionary", "false")
    try:
        write_history(quotes(spark, [(f"name {i}", i, 1, 1) for i in range(0, 5000, 2)]), target)
    finally:
        spark.conf.unset("parquet.enable.dictionary")

    def rows_read(name):
        df = read_history(spark, target, items=[name])
        df.collect()
        plan = df._jdf.queryExecution().executedPlan()
        scan = plan.collectLeaves().apply(0)
        return scan.metrics().apply("numOutputRows").value()

    assert rows_read("name 4000") > 0 and rows_read("name 4001") == 0
    assert list_children(spark, target)
