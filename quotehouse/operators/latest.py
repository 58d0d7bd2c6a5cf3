"""Newest row per quote key.

The warehouse rule: for each (basDt, itmsNm, mrktCtg) keep the row with the greatest
`update`, breaking ties on the quote values in schema order, greatest first and nulls
lowest; identical rows survive once. Null key values group together.

The rule is written as `max(struct(preference..., rest...))` grouped by the key. A struct
compares field by field with nulls lowest, which is exactly the preference order, and
`max` is a partial aggregate: every map task reduces its share of a key to one row
before the shuffle. A key holding a third of all rows therefore costs one row per map
task on the wire, where a window would sort all of its rows in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.schema import KEY_COLUMNS, PREFERENCE_ORDER

_WINNER = "__winner"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    order: Sequence[str] = PREFERENCE_ORDER,
) -> DataFrame:
    """Keep the whole preferred row of each key, with the input's columns and order.

    `order` lists the columns compared, most significant first; each is taken greatest
    first with nulls lowest. Columns in neither `keys` nor `order` ride along and break
    any remaining tie, so identical rows come out once.
    """
    columns = df.columns
    keys = list(keys)
    ranked = [c for c in order if c in columns and c not in keys]
    rest = [c for c in columns if c not in keys and c not in ranked]
    payload = ranked + rest
    if not payload:
        return df.select(*keys).distinct()
    winner = F.max(F.struct(*[F.col(c) for c in payload])).alias(_WINNER)
    best = df.groupBy(*[F.col(k) for k in keys]).agg(winner)
    return best.select(*[_pick(c, keys) for c in columns])


def _pick(name: str, keys: Sequence[str]) -> Column:
    if name in keys:
        return F.col(name)
    return F.col(f"{_WINNER}.{name}").alias(name)


# Reference SQL for the rule, over a view `rows_in` with the detail columns.
LATEST_PER_KEY_SQL = """
SELECT itmsNm, mrktCtg, clpr, vs, fltRt, mkp, hipr, lopr, trqu, trPrc, lstgStCnt,
       mrktTotAmt, "update", modified, basDt
FROM rows_in
QUALIFY row_number() OVER (
  PARTITION BY basDt, itmsNm, mrktCtg
  ORDER BY "update" DESC NULLS LAST, clpr DESC NULLS LAST, vs DESC NULLS LAST,
           fltRt DESC NULLS LAST, mkp DESC NULLS LAST, hipr DESC NULLS LAST,
           lopr DESC NULLS LAST, trqu DESC NULLS LAST, trPrc DESC NULLS LAST,
           lstgStCnt DESC NULLS LAST, mrktTotAmt DESC NULLS LAST,
           modified DESC NULLS LAST) = 1
"""


def latest_sql_over(source_sql: str) -> str:
    """The reference SQL of the rule applied to an arbitrary row source."""
    return f"WITH rows_in AS ({source_sql})\n{LATEST_PER_KEY_SQL}"
