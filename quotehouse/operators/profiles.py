"""Profiles and checks over quote batches and the merged history.

All are aggregates or key-local windows. Windows are only used over
(instrument, market) series after the newest-row rule, where a series holds at most one
row per business date, so no window partition grows with the feed's volume per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.functions.clock import local_date
from quotehouse.operators.latest import latest_per_key
from quotehouse.schema import DETAIL_COLUMNS, KEY_COLUMNS, PREFERENCE_ORDER, VALUE_COLUMNS


def batch_date_profile(batches: DataFrame) -> DataFrame:
    """Rows per (run stamp, business date), and how many days late the run came."""
    counts = batches.groupBy("update", "basDt").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "update", "basDt", "n_rows",
        F.datediff(local_date(F.col("update")), F.col("basDt")).alias("lag_days"),
    )


def key_duplicates(history: DataFrame) -> DataFrame:
    """Keys stored more than once: row count and count of distinct whole rows.

    A narrow count per key (three columns, partial aggregation) finds the duplicated
    keys first; whole rows are compared only for those keys, joined back null-safely.
    Duplicates are rare, so the wide comparison touches a small share of the history,
    and no key's rows are ever gathered in one task.
    """
    counts = history.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows"))
    repeated = counts.where(F.col("n_rows") > 1)
    keys = repeated.select([F.col(k).alias(f"_{k}") for k in KEY_COLUMNS])
    on = [history[k].eqNullSafe(keys[f"_{k}"]) for k in KEY_COLUMNS]
    rows = history.join(keys, on, "left_semi")
    distinct = rows.groupBy(*DETAIL_COLUMNS).agg(F.lit(1).alias("_one")).groupBy(
        *KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n_distinct"))
    r = repeated.alias("r")
    d = distinct.alias("d")
    joined = r.join(d, [F.col(f"r.{k}").eqNullSafe(F.col(f"d.{k}")) for k in KEY_COLUMNS])
    return joined.select(*[F.col(f"r.{k}").alias(k) for k in KEY_COLUMNS],
                         F.col("r.n_rows"), F.col("d.n_distinct"))


def name_key_collisions(raw: DataFrame) -> DataFrame:
    """Raw (date, name, market) groups carrying more than one distinct instrument code."""
    groups = raw.groupBy("basDt", "itmsNm", "mrktCtg").agg(
        F.count_distinct("srtnCd").alias("n_codes"), F.count(F.lit(1)).alias("n_rows"))
    return groups.where(F.col("n_codes") > 1)


def partition_profile(rows: DataFrame) -> DataFrame:
    """Per business date: rows, distinct instrument names, and the newest load stamp."""
    return rows.groupBy("basDt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("itmsNm").alias("n_names"),
        F.max("update").alias("max_update"),
    )


def market_series(rows: DataFrame) -> DataFrame:
    """Per market and business date: instruments quoted, price sums, traded value."""
    return rows.groupBy("mrktCtg", "basDt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("clpr").alias("clpr"),
        F.sum("mkp").alias("mkp"),
        F.sum("hipr").alias("hipr"),
        F.sum("lopr").alias("lopr"),
        F.sum(F.col("trPrc").cast("decimal(38,0)")).cast("decimal(38,0)").alias("trPrc"),
    )


def approx_names_per_market_day(batches: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct instrument names per market and business date, in one pass.

    A theta sketch per group is built as a partial aggregate, so each task ships one small
    sketch per group. It keeps up to 2**lg_k hashes: groups with fewer names are counted
    exactly, larger ones within about 1% at 14. Sketches pass over empty text, so every
    name is given a prefix first.
    """
    names = batches.where(F.col("mrktCtg").isNotNull() & F.col("basDt").isNotNull())
    sketch = F.theta_sketch_agg(F.concat(F.lit("="), F.col("itmsNm")), lg_k)
    return names.groupBy("mrktCtg", "basDt").agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double").alias("n_names_est"))


def sanity_rules() -> list[tuple[str, Column]]:
    """Named price rules; each is true when the quote breaks it.

    A rule applies only when every field it reads is present.
    """
    def present(*cols: str) -> Column:
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        return cond

    clpr, mkp, hipr, lopr = (F.col(c) for c in ("clpr", "mkp", "hipr", "lopr"))
    return [
        ("low_above_high", present("lopr", "hipr") & (lopr > hipr)),
        ("close_outside_range", present("clpr", "lopr", "hipr") & ((clpr < lopr) | (clpr > hipr))),
        ("open_outside_range", present("mkp", "lopr", "hipr") & ((mkp < lopr) | (mkp > hipr))),
        ("non_positive_price", present("clpr") & (clpr <= 0)),
    ]


def sanity_violations(rows: DataFrame) -> DataFrame:
    """One row per quote and broken price rule."""
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in sanity_rules()])
    broken = F.filter(flags, lambda r: r.isNotNull())
    return rows.select(*KEY_COLUMNS, F.explode(broken).alias("rule"))


def complete_series(rows: DataFrame) -> DataFrame:
    """Rows whose date, name and market are all present: the instrument series."""
    return rows.where(F.col("basDt").isNotNull() & F.col("itmsNm").isNotNull()
                      & F.col("mrktCtg").isNotNull())


def price_change_breaks(rows: DataFrame) -> DataFrame:
    """Quotes whose reported change differs from close minus the previous stored close."""
    series = complete_series(rows)
    w = Window.partitionBy("itmsNm", "mrktCtg").orderBy("basDt")
    with_prev = series.select(
        "itmsNm", "mrktCtg", "basDt", "clpr", "vs",
        F.lag("basDt").over(w).alias("prev_basDt"),
        F.lag("clpr").over(w).alias("prev_clpr"),
    )
    return with_prev.where(
        F.col("prev_basDt").isNotNull() & F.col("clpr").isNotNull() & F.col("vs").isNotNull()
        & F.col("prev_clpr").isNotNull()
        & (F.col("vs") != F.col("clpr") - F.col("prev_clpr"))
    )


def series_gaps(rows: DataFrame) -> DataFrame:
    """Business dates strictly inside an instrument's span on which it has no row.

    The business calendar is every date that occurs at all. Each row looks up the series'
    next date, and only the days between the two are listed and kept if they are in the
    calendar; a series without gaps lists little more than its weekends.
    """
    series = complete_series(rows).select("itmsNm", "mrktCtg", "basDt")
    calendar = series.select("basDt").distinct()
    w = Window.partitionBy("itmsNm", "mrktCtg").orderBy("basDt")
    followed = series.withColumn("next", F.lead("basDt").over(w))
    between = followed.where(F.datediff("next", "basDt") > 1).select(
        "itmsNm", "mrktCtg",
        F.explode(F.sequence(F.date_add("basDt", 1), F.date_sub("next", 1))).alias("basDt"))
    # The calendar holds one row per business date, so broadcasting it is bounded.
    return between.join(F.broadcast(calendar), "basDt", "left_semi").select("itmsNm", "mrktCtg", "basDt")


def month_start(date: str) -> Column:
    """The first day of a date's month."""
    return F.trunc(F.col(date), "month")


def monthly_bars(rows: DataFrame) -> DataFrame:
    """Open, high, low, close, traded quantity and value of each instrument and month.

    Open and close are the first and last non-null ones of the month.
    """
    def dated(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col("basDt"))

    def total(name: str) -> Column:
        return F.sum(F.col(name).cast("decimal(28,0)")).cast("decimal(38,0)").alias(name)

    return complete_series(rows).groupBy("itmsNm", "mrktCtg", month_start("basDt").alias("month")).agg(
        F.min_by("mkp", dated("mkp")).alias("mkp"), F.max("hipr").alias("hipr"), F.min("lopr").alias("lopr"),
        F.max_by("clpr", dated("clpr")).alias("clpr"), total("trqu"), total("trPrc"),
        F.count(F.lit(1)).alias("n_days"))


def capitalisation_index(rows: DataFrame) -> DataFrame:
    """Each market's daily capitalisation index, chained over instruments present on both days.

    A row counts towards its date's growth when the instrument's previous row lies on the
    market's previous date, so listings and delistings leave the level alone. The chain runs
    over one row per market and date.
    """
    series = complete_series(rows).where("mrktTotAmt > 0").select("mrktCtg", "itmsNm", "basDt", "mrktTotAmt")
    per_pair = Window.partitionBy("mrktCtg", "itmsNm").orderBy("basDt")
    per_market = Window.partitionBy("mrktCtg").orderBy("basDt")
    before = series.withColumns({"prev_date": F.lag("basDt").over(per_pair),
                                 "prev_amt": F.lag("mrktTotAmt").over(per_pair)})
    wide = "decimal(28,0)"
    # Growth per market, date and previous date, of which only the market's own previous date counts.
    grouped = before.groupBy("mrktCtg", "basDt", "prev_date").agg(
        F.sum(F.col("mrktTotAmt").cast(wide)).alias("now"), F.sum(F.col("prev_amt").cast(wide)).alias("then"),
        F.count(F.lit(1)).alias("n"))
    dates = grouped.select("mrktCtg", "basDt").distinct().withColumn("market_prev", F.lag("basDt").over(per_market))
    common = F.col("prev_date") == F.col("market_prev")
    daily = grouped.join(dates, ["mrktCtg", "basDt"]).groupBy("mrktCtg", "basDt").agg(
        F.sum(F.when(common, F.col("now"))).cast("double").alias("now"),
        F.sum(F.when(common, F.col("then"))).cast("double").alias("then"),
        F.coalesce(F.sum(F.when(common, F.col("n"))), F.lit(0)).alias("n_common"))
    growth = F.coalesce(F.log(F.col("now") / F.col("then")), F.lit(0.0))
    return daily.select("mrktCtg", "basDt", (100 * F.exp(F.sum(growth).over(per_market))).alias("index_level"),
                        "n_common")


def version_timeline(rows: DataFrame) -> DataFrame:
    """Every version of each quote, with the time it was replaced and whether its values changed.

    A version is one key at one run stamp. Repeats are merged first, so a key has at most one
    row per run when its versions are put in order.
    """
    versions = latest_per_key(rows.where(F.col("update").isNotNull()), keys=[*KEY_COLUMNS, "update"])
    w = Window.partitionBy(*KEY_COLUMNS).orderBy("update")
    values = F.struct(*VALUE_COLUMNS)
    return versions.select(
        *DETAIL_COLUMNS, F.lead("update").over(w).alias("valid_to"),
        F.when(F.lag("update").over(w).isNotNull(), ~values.eqNullSafe(F.lag(values).over(w))).alias("changed"))


def latest_snapshot(rows: DataFrame) -> DataFrame:
    """Each instrument's (name, market) row of the greatest business date."""
    dated = rows.where(F.col("basDt").isNotNull())
    return latest_per_key(dated, keys=["itmsNm", "mrktCtg"], order=["basDt"])


def _preference(prefix: str) -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in PREFERENCE_ORDER])


def change_report(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Classify each batch key against stored history: new, replay, correction or stale.

    History is first cut to the business dates the batch carries (a semi-join on the
    small date list, which prunes partitions of a stored history). Both sides are then
    reduced to their winning row per key and joined on the key with null-safe equality.
    """
    # One row per business date the batch carries: bounded by the calendar.
    dates = F.broadcast(batch.select(F.col("basDt").alias("_d")).distinct())
    history = history.join(dates, history["basDt"].eqNullSafe(dates["_d"]), "left_semi")
    b = latest_per_key(batch).select([F.col(c).alias(f"b_{c}") for c in DETAIL_COLUMNS])
    h = latest_per_key(history).select([F.col(c).alias(f"h_{c}") for c in DETAIL_COLUMNS])
    on = [F.col(f"b_{k}").eqNullSafe(F.col(f"h_{k}")) for k in KEY_COLUMNS]
    # A marker column tells a matched history row from a missing one, since a stored
    # row may itself be null in every column.
    joined = b.join(h.withColumn("h_present", F.lit(True)), on, "left")
    same_row = F.lit(True)
    for c in DETAIL_COLUMNS:
        same_row = same_row & F.col(f"b_{c}").eqNullSafe(F.col(f"h_{c}"))
    same_values = F.lit(True)
    for c in VALUE_COLUMNS:
        same_values = same_values & F.col(f"b_{c}").eqNullSafe(F.col(f"h_{c}"))
    history_wins = _preference("h_") > _preference("b_")
    change = (F.when(F.col("h_present").isNull(), "new")
              .when(same_row, "replay")
              .when(history_wins, "stale")
              .when(same_values, "replay")
              .otherwise("correction"))
    return joined.select(
        F.col("b_basDt").alias("basDt"), F.col("b_itmsNm").alias("itmsNm"),
        F.col("b_mrktCtg").alias("mrktCtg"), change.alias("change"),
        F.col("h_update").alias("history_update"), F.col("b_update").alias("batch_update"))
