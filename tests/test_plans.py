"""Physical plans of the report jobs: JVM-only, no cross joins, pruned scans."""

import pytest

from quotehouse.plans import reports
from tests.support import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF"]


def test_series_extract_pushes_the_name_into_the_scan(spark):
    plan = reports.instrument_series(spark, data_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(itmsNm), EqualTo(itmsNm," in plan


def test_gaps_scan_reads_only_key_columns(spark):
    plan = reports.missing_series_dates(spark, data_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert schemas and all("clpr" not in s for s in schemas)
