"""Column layouts of the quote warehouse.

The warehouse keeps one row per (business date, instrument name, market).
The key is not declared anywhere; the newest-row-per-key rule enforces it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 detail columns in warehouse order, with their Spark types.
DETAIL_FIELDS: list[tuple[str, T.DataType]] = [
    ("itmsNm", T.StringType()),
    ("mrktCtg", T.StringType()),
    ("clpr", T.LongType()),
    ("vs", T.LongType()),
    ("fltRt", T.DoubleType()),
    ("mkp", T.LongType()),
    ("hipr", T.LongType()),
    ("lopr", T.LongType()),
    ("trqu", T.LongType()),
    ("trPrc", T.LongType()),
    ("lstgStCnt", T.LongType()),
    ("mrktTotAmt", T.LongType()),
    ("update", T.TimestampType()),
    ("modified", T.TimestampType()),
    ("basDt", T.DateType()),
]

DETAIL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in DETAIL_FIELDS])
DETAIL_COLUMNS: list[str] = [n for n, _ in DETAIL_FIELDS]

# Natural key of a quote row, and the column that versions it.
KEY_COLUMNS: list[str] = ["basDt", "itmsNm", "mrktCtg"]
VERSION_COLUMN = "update"

# Quote values compared after the version when two rows of a key tie, in this order.
VALUE_COLUMNS: list[str] = [
    "clpr", "vs", "fltRt", "mkp", "hipr", "lopr", "trqu", "trPrc", "lstgStCnt", "mrktTotAmt",
]

# Full preference order for the newest row of a key: greatest first, nulls lowest.
# `modified` comes last so that rows equal in everything else resolve deterministically.
PREFERENCE_ORDER: list[str] = [VERSION_COLUMN, *VALUE_COLUMNS, "modified"]

INTEGER_COLUMNS: list[str] = [
    "clpr", "vs", "mkp", "hipr", "lopr", "trqu", "trPrc", "lstgStCnt", "mrktTotAmt",
]
DECIMAL_COLUMNS: list[str] = ["fltRt"]

# Fields of one quote record as the API sends it (all text); srtnCd and isinCd are extras.
RECORD_FIELDS: list[str] = [
    "basDt", "srtnCd", "isinCd", "itmsNm", "mrktCtg", "clpr", "vs", "fltRt",
    "mkp", "hipr", "lopr", "trqu", "trPrc", "lstgStCnt", "mrktTotAmt",
]

# A landed raw record: the request date it was fetched for, then the record fields.
RAW_COLUMNS: list[str] = ["request_date", *RECORD_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in RAW_COLUMNS])

# The partition column of the stored history.
PARTITION_COLUMN = "basDt"

# Time zone of the market; business calendars and log years are read in it.
MARKET_TIME_ZONE = "Asia/Seoul"



# Declared warehouse types (as in a load job's field list) and their Spark types.
DECLARED_TYPES: dict[str, T.DataType] = {
    "STRING": T.StringType(),
    "INTEGER": T.LongType(),
    "FLOAT": T.DoubleType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
}


def struct_from_fields(fields: list[dict]) -> T.StructType:
    """A Spark schema from a declared list of `{"name", "type", "mode"}` fields.

    INTEGER and FLOAT become 64-bit types, since capitalisation overflows 32 bits;
    `REQUIRED` fields are not nullable. The date column is named `basDt` whatever its
    declared spelling, matching the warehouse's emitted name.
    """
    out = []
    for f in fields:
        name = "basDt" if f["name"].lower() == "basdt" else f["name"]
        out.append(T.StructField(name, DECLARED_TYPES[f["type"].upper()],
                                 f.get("mode", "NULLABLE").upper() != "REQUIRED"))
    return T.StructType(out)
