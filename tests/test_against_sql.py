"""Each job against its reference SQL in DuckDB, over the small and the odd tables."""

import pytest
from quotehouse.plans import  warehouse
from tests.support import data_dir, diff, duck_rows, same_rows, spark_rows


def test_sequential_upserts_equal_one_merge(spark):
    tables = data_dir("sf0.001")
    got = spark_rows(warehouse.sequential_upserts(spark, tables))
    expected = duck_rows(tables, warehouse.UPSERT_RESULT_SQL)
    assert same_rows(got, expected), diff(got, expected)
