"""Instruments over time: adjusted closes, risk, and the names behind each code.

The series functions take rows under the newest-row rule, where an instrument has at most one row
per business date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.functions.text import parse_business_date
from quotehouse.operators.profiles import complete_series

PAIR = ("itmsNm", "mrktCtg")


def adjusted_closes(rows: DataFrame) -> DataFrame:
    """Closes adjusted for splits and similar events, with the newest close as it is.

    A quote's change is reported against a reference price, its close minus `vs`. Where that
    differs from the close of the business date before, all earlier closes are scaled by the
    ratio of the two. Nothing is scaled where the change or the row of the date before is
    missing, or the reference price isn't positive.
    """
    series = complete_series(rows).where("clpr > 0").select(*PAIR, "basDt", "clpr", "vs")
    # One row per business date: small enough for one task, and to broadcast.
    dates = series.select("basDt").distinct()
    calendar = dates.withColumn("date_before", F.lag("basDt").over(Window.orderBy("basDt")))
    in_order = Window.partitionBy(*PAIR).orderBy("basDt")
    reference = F.col("clpr") - F.col("vs")
    applies = (reference > 0) & (F.lag("basDt").over(in_order) == F.col("date_before"))
    factor = F.when(applies, reference / F.lag("clpr").over(in_order)).otherwise(1.0)
    later = Window.partitionBy(*PAIR).orderBy(F.desc("basDt")).rowsBetween(Window.unboundedPreceding, -1)
    return (series.join(F.broadcast(calendar), "basDt").withColumn("factor", factor)
            .select(*PAIR, "basDt", "clpr", (F.col("clpr") * F.coalesce(F.product("factor").over(later), F.lit(1.0))).alias("adj_clpr")))


def risk_profile(rows: DataFrame) -> DataFrame:
    """Volatility, sensitivity to the market and deepest fall of each instrument.

    Returns are those that the quotes report. The market's return on a date is the plain mean
    over its instruments.
    """
    ratio = F.col("clpr") / (F.col("clpr") - F.col("vs"))
    returns = (complete_series(rows).where("clpr > 0 AND clpr - vs > 0")
               .select(*PAIR, "basDt", ratio.alias("ratio"), F.log(ratio).alias("ret")))
    market = returns.groupBy("mrktCtg", "basDt").agg(F.avg("ret").alias("market_ret"))
    so_far = Window.partitionBy(*PAIR).orderBy("basDt").rowsBetween(Window.unboundedPreceding, 0)
    levels = (returns.join(market, ["mrktCtg", "basDt"]).withColumn("level", F.product("ratio").over(so_far))
              .withColumn("fall", 1 - F.col("level") / F.greatest(F.max("level").over(so_far), F.lit(1.0))))
    moves = F.max("market_ret") > F.min("market_ret")
    return levels.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_returns"), F.stddev_samp("ret").alias("volatility"),
        F.when(moves, F.covar_samp("ret", "market_ret") / F.var_samp("market_ret")).alias("beta"),
        F.max("fall").alias("max_drawdown"))


def code_names(records: DataFrame) -> DataFrame:
    """Every name and market that each instrument code was quoted under, and when.

    Text is compared exactly, as the history's key does. Records without a code or a real date
    are passed over; nulls and empty texts are the same.
    """
    date = parse_business_date(F.col("basDt"))
    texts = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("srtnCd", *PAIR)]
    spans = (records.select(*texts, date.alias("date")).where("srtnCd IS NOT NULL AND date IS NOT NULL")
             .groupBy("srtnCd", *PAIR, "date").count().groupBy("srtnCd", *PAIR)
             .agg(F.min("date").alias("first_basDt"), F.max("date").alias("last_basDt"), F.count(F.lit(1)).alias("n_dates")))
    newest = spans.groupBy("srtnCd").agg(F.max("last_basDt").alias("newest"))
    shared = spans.groupBy(*[F.col(c).alias(f"same_{c}") for c in PAIR]).agg(F.count(F.lit(1)).alias("n_codes"))
    same_name = F.col("itmsNm").eqNullSafe(F.col("same_itmsNm")) & F.col("mrktCtg").eqNullSafe(F.col("same_mrktCtg"))
    return spans.join(newest, "srtnCd").join(shared, same_name).select(
        "srtnCd", *PAIR, "first_basDt", "last_basDt", "n_dates", (F.col("last_basDt") == F.col("newest")).alias("is_latest"), "n_codes")
