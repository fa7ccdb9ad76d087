"""Declared schemas of every stored table.  Types are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw chain: one row per contract per fetch, in declared column order.
RAW_CHAIN = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("snapshot_ts", T.TimestampNTZType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("spot_price", T.DoubleType()),
    T.StructField("expiry", T.DateType()),
    T.StructField("strike", T.DoubleType()),
    T.StructField("option_type", T.StringType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("last", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("open_interest", T.DoubleType()),
    T.StructField("implied_volatility", T.DoubleType()),
    T.StructField("in_the_money", T.BooleanType()),
    T.StructField("contract_symbol", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
])
RAW_COLUMNS = RAW_CHAIN.fieldNames()
RAW_DOUBLE_COLUMNS = [f.name for f in RAW_CHAIN.fields if isinstance(f.dataType, T.DoubleType)]

# The five daily factors, in declared order.
FACTOR_NAMES = ["atm_iv_30d", "pcr_volume", "pcr_oi", "total_oi", "total_volume"]

# Daily (and session-aligned) factor table.
FACTORS = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(name, T.DoubleType()) for name in FACTOR_NAMES]
)
FACTOR_COLUMNS = FACTORS.fieldNames()

FETCH_ATTEMPTS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("error_text", T.StringType()),
    T.StructField("quote_json", T.StringType()),
])

# Vendor columns as sent; numbers arrive as text.
VENDOR_NUMERIC_COLUMNS = ["strike", "bid", "ask", "lastPrice", "volume", "openInterest",
                          "impliedVolatility"]
VENDOR_CHAIN_ROWS = T.StructType(
    [T.StructField("fetch_id", T.LongType()), T.StructField("row_pos", T.IntegerType()),
     T.StructField("symbol", T.StringType()), T.StructField("expiration", T.StringType()),
     T.StructField("optionType", T.StringType())]
    + [T.StructField(name, T.StringType()) for name in VENDOR_NUMERIC_COLUMNS]
    + [T.StructField("inTheMoney", T.BooleanType()), T.StructField("contractSymbol", T.StringType())]
)
# A vendor batch must carry these to be conformed at all.
VENDOR_REQUIRED_COLUMNS = ["fetch_id", "row_pos", "expiration", "optionType", "strike"]

FACTOR_ROWS = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("row_num", T.LongType()),
     T.StructField("date", T.StringType()), T.StructField("symbol", T.StringType())]
    + [T.StructField(name, T.DoubleType()) for name in FACTOR_NAMES]
)

UNIVERSE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

MANIFEST_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("manifest", T.StringType()),
    T.StructField("line", T.StringType()),
])

EXCHANGE_CLOSURES = T.StructType([
    T.StructField("closure_date", T.DateType()),
    T.StructField("reason", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "chain_snapshots": RAW_CHAIN,
    "fetch_attempts": FETCH_ATTEMPTS,
    "vendor_chain_rows": VENDOR_CHAIN_ROWS,
    "factor_rows": FACTOR_ROWS,
    "universe_lines": UNIVERSE_LINES,
    "manifest_lines": MANIFEST_LINES,
    "exchange_closures": EXCHANGE_CLOSURES,
}


def require_vendor_columns(columns: list[str]) -> None:
    """A vendor batch lacking a required column cannot be conformed."""
    missing = [c for c in VENDOR_REQUIRED_COLUMNS if c not in columns]
    if missing:
        raise ValueError(f"vendor rows lack required columns: {', '.join(missing)}")
