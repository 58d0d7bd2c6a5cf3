"""Adjusted closes and risk of made-up series, worked out by hand."""

import datetime as dt
import math

import pytest

from quotehouse.operators.instruments import adjusted_closes, risk_profile

DAY = dt.date(2024, 5, 1)


def series(spark, rows):
    """Made-up quotes of (name, day, close, change)."""
    return spark.createDataFrame([(n, "KOSPI", DAY + dt.timedelta(days=d), c, v) for n, d, c, v in rows],
                                 "itmsNm string, mrktCtg string, basDt date, clpr long, vs long")


def test_a_split_scales_earlier_closes(spark):
    # "a" is split two for one before day 2; "b" misses day 1, so its jump stays.
    rows = [("a", 0, 100, 0), ("a", 1, 120, 20), ("a", 2, 66, 6), ("a", 3, 60, None), ("b", 0, 10, 0), ("b", 2, 50, 1)]
    found = {(r.itmsNm, (r.basDt - DAY).days): r.adj_clpr for r in adjusted_closes(series(spark, rows)).collect()}
    assert found == pytest.approx({("a", 0): 50, ("a", 1): 60, ("a", 2): 66, ("a", 3): 60, ("b", 0): 10, ("b", 2): 50})


def test_risk(spark):
    rows = [("a", 0, 90, -10), ("a", 1, 180, 90), ("a", 2, 90, -90), ("b", 0, 5, 0)]
    found = {r.itmsNm: r for r in risk_profile(series(spark, rows)).collect()}
    assert found["a"].max_drawdown == pytest.approx(0.5) and found["a"].n_returns == 3
    returns = [math.log(0.9), math.log(2), math.log(0.5)]
    mean = sum(returns) / 3
    assert found["a"].volatility == pytest.approx(math.sqrt(sum((r - mean) ** 2 for r in returns) / 2))
    assert (found["b"].volatility, found["b"].beta, found["b"].max_drawdown) == (None, None, 0)
