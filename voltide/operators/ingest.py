"""Collection side: symbol universe, quotes, conforming landed vendor rows, fetch status.

Vendor fetches are landed once (``fetch_attempts`` plus ``vendor_chain_rows``) and everything
here is a deterministic function of the landed rows, so re-running never fetches again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.functions.clean import (
    lenient_number,
    leading_date,
    quoted_spot,
    strip_space,
    vendor_option_type,
)
from voltide.functions.ordering import number_rows
from voltide.schemas import RAW_COLUMNS, require_vendor_columns

# Vendor column -> raw chain column, for the numeric fields.
VENDOR_NUMBER_RENAMES = {
    "strike": "strike",
    "bid": "bid",
    "ask": "ask",
    "lastPrice": "last",
    "volume": "volume",
    "openInterest": "open_interest",
    "impliedVolatility": "implied_volatility",
}

# Order in which landed rows arrive, and so the order of their ingest numbers.
ARRIVAL_ORDER = ["requested_at", "fetch_id", "row_pos"]


def symbol_universe(lines: DataFrame) -> DataFrame:
    """Distinct upper-cased symbols of list-file lines, sorted; comments and blanks dropped."""
    text = strip_space("line")
    return (
        lines.select(text.alias("_text"))
        .filter((F.col("_text") != "") & ~F.col("_text").startswith("#"))
        .select(F.upper("_text").alias("symbol"))
        .distinct()
        .orderBy("symbol")
    )


def resolve_universe(spark: SparkSession, symbols: str | None = None, list_path: str | None = None,
                     default: list[str] | None = None) -> DataFrame:
    """The universe from a comma list, else a symbol-list file, else a default list.

    The comma list is split like a file's lines; a list file is read with Spark's text
    source, so it may live on shared storage.  With no source at all, or a list file that does
    not exist, it is an error.  All three go through the same trimming and de-duplication.
    """
    if symbols is not None:
        lines = spark.createDataFrame([(s,) for s in symbols.split(",")], "line string")
    elif list_path is not None:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(list_path)
        if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
            raise FileNotFoundError(f"symbol list not found: {list_path}")
        lines = spark.read.text(list_path).withColumnRenamed("value", "line")
    elif default is not None:
        lines = spark.createDataFrame([(s,) for s in default], "line string")
    else:
        raise ValueError("no symbol source: give a comma list, a list file or a default list")
    return symbol_universe(lines)


def quote_spots(attempts: DataFrame) -> DataFrame:
    """Spot price of each fetch from its quote payload (NULL when unusable)."""
    return attempts.select("fetch_id", "symbol", quoted_spot("quote_json", "symbol").alias("spot_price"))


def spot_attach(vendor_rows: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each vendor row with its fetch's quoted spot; rows without a usable quote keep NULL."""
    spots = quote_spots(attempts).select("fetch_id", "spot_price")
    return vendor_rows.join(spots, "fetch_id", "left").select(
        "fetch_id", "row_pos", "contractSymbol", "spot_price")


def conform_columns(vendor_rows: DataFrame, attempts: DataFrame) -> DataFrame:
    """Vendor rows projected onto the raw schema, except ``ingest_seq``; arrival keys kept."""
    require_vendor_columns(vendor_rows.columns)
    fetches = attempts.select(
        "fetch_id", "requested_at",
        F.upper("symbol").alias("_attempt_symbol"),
        quoted_spot("quote_json", "symbol").alias("_spot"),
    )
    v = vendor_rows.join(fetches, "fetch_id", "inner")
    numbers = {raw: lenient_number(F.col(vendor)) if vendor in v.columns else F.lit(None).cast("double")
               for vendor, raw in VENDOR_NUMBER_RENAMES.items()}
    itm = F.col("inTheMoney") if "inTheMoney" in v.columns else F.lit(False)
    contract = F.coalesce(F.col("contractSymbol"), F.lit("")) if "contractSymbol" in v.columns else F.lit("")
    return v.select(
        F.to_date("requested_at").alias("snapshot_date"),
        F.col("requested_at").alias("snapshot_ts"),
        F.col("_attempt_symbol").alias("symbol"),
        F.col("_spot").alias("spot_price"),
        leading_date("expiration").alias("expiry"),
        numbers["strike"].alias("strike"),
        vendor_option_type("optionType").alias("option_type"),
        numbers["bid"].alias("bid"),
        numbers["ask"].alias("ask"),
        numbers["last"].alias("last"),
        numbers["volume"].alias("volume"),
        numbers["open_interest"].alias("open_interest"),
        numbers["implied_volatility"].alias("implied_volatility"),
        itm.alias("in_the_money"),
        contract.alias("contract_symbol"),
        "requested_at", "fetch_id", "row_pos",
    )


def chain_conform(vendor_rows: DataFrame, attempts: DataFrame, first_seq: int = 1) -> DataFrame:
    """Landed vendor rows as raw chain rows, numbered first_seq, first_seq+1, ... in arrival order."""
    conformed = conform_columns(vendor_rows, attempts)
    numbered = number_rows(conformed, ARRIVAL_ORDER, "ingest_seq", start=first_seq)
    return numbered.select(*RAW_COLUMNS)


def vendor_row_counts(vendor_rows: DataFrame) -> DataFrame:
    return vendor_rows.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("rows"))


def collect_status(attempts: DataFrame, vendor_rows: DataFrame) -> DataFrame:
    """Each fetch as 'failed' (an error), 'success' (vendor rows landed) or 'skipped' (none)."""
    counts = vendor_row_counts(vendor_rows)
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("error_text").isNotNull(), F.lit("failed"))
        .when(rows > 0, F.lit("success"))
        .otherwise(F.lit("skipped"))
    )
    return attempts.join(counts, "fetch_id", "left").select(
        "fetch_id", "run_id", "symbol", status.alias("status"), rows.alias("rows"))


def status_counts(status: DataFrame) -> DataFrame:
    """Per run: fetches that succeeded, failed and were skipped, zeros included."""
    return status.groupBy("run_id").agg(
        F.count_if(F.col("status") == "success").alias("success"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
    )


def run_status_counts(attempts: DataFrame, vendor_rows: DataFrame) -> DataFrame:
    return status_counts(collect_status(attempts, vendor_rows))


# Vendor columns whose landed text conforming may turn into a missing value.
REJECT_CHECKED_COLUMNS = ["expiration", "strike", "bid", "ask", "lastPrice", "volume",
                          "openInterest", "impliedVolatility"]


def vendor_row_rejects(vendor_rows: DataFrame) -> DataFrame:
    """Per fetch and vendor column: landed values that conforming turns into NULL."""
    parsed = {c: (leading_date(c) if c == "expiration" else lenient_number(c)) for c in REJECT_CHECKED_COLUMNS}
    cells = vendor_rows.select(
        "fetch_id",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).alias("text"), parsed[c].isNull().alias("bad"))
            for c in REJECT_CHECKED_COLUMNS
        ])).alias("cell"),
    ).select("fetch_id", "cell.column", "cell.text", "cell.bad")
    return (
        cells.filter(F.col("text").isNotNull() & F.col("bad"))
        .groupBy("fetch_id", "column")
        .agg(F.count(F.lit(1)).alias("rejected"), F.min("text").alias("example"))
    )
