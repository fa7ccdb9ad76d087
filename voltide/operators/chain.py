"""Raw chain clean-up: NaN handling, keep-last de-duplication, validation and restriction.

The clean chain is the input of every factor.  Keep-last ranks the versions of each fine
contract key (symbol, day, contract) by arrival, so a symbol-day with very many rows is spread
over many tasks.  Rows are dealt out before they are sorted, to more tasks the more rows there are, so a
task's memory stays the same when the history grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.functions.clean import nan_to_null
from voltide.functions.ordering import dealt
from voltide.schemas import RAW_COLUMNS, RAW_DOUBLE_COLUMNS

DAY_KEY = ["symbol", "snapshot_date"]
#: What keep-last tells rows apart by; see ``contract_key_columns``.
CONTRACT_KEY = ["snapshot_date", "symbol", "_k_id", "_k_expiry", "_k_strike", "_k_type"]


def clean_nan(chain: DataFrame) -> DataFrame:
    """NaN in any double column becomes NULL; other columns pass unchanged."""
    return chain.select(*[
        nan_to_null(c).alias(c) if c in RAW_DOUBLE_COLUMNS else F.col(c) for c in chain.columns
    ])


def has_contract_id() -> Column:
    return F.coalesce(F.col("contract_symbol"), F.lit("")) != ""


def contract_key_columns() -> list[Column]:
    """Contract key: the vendor id when present, else (expiry, strike, option_type)."""
    has_id = has_contract_id()
    return [
        F.when(has_id, F.col("contract_symbol")).alias("_k_id"),
        F.when(~has_id, F.col("expiry")).alias("_k_expiry"),
        F.when(~has_id, F.col("strike")).alias("_k_strike"),
        F.when(~has_id, F.col("option_type")).alias("_k_type"),
    ]


def chain_upsert(chain: DataFrame, columns: list[str] | None = None, whole_days: bool = False) -> DataFrame:
    """One row per (symbol, snapshot_date, contract key): the row with the largest ingest_seq.

    The whole row is kept; contracts absent from later arrivals of a day stay.  Rows equal in
    ingest_seq are identical copies, so any of them may be kept.  Applying it twice changes
    nothing.  ``columns`` limits the carried columns to what a consumer reads, so the scan is
    pruned.  A window group is one contract's versions on one day, a handful of rows.
    With ``whole_days``, work on symbol-days that follows needs no exchange of its own.
    """
    keep = [c for c in RAW_COLUMNS if columns is None or c in columns or c in DAY_KEY
            or c == "ingest_seq"]
    return latest_versions(chain.select(*{*keep, "contract_symbol", "expiry", "strike", "option_type"}), keep, whole_days=whole_days)


def dealt_by_contract(chain: DataFrame, keep: list[str], in_order: bool = False, whole_days: bool = False) -> DataFrame:
    """The columns ``keep`` and the contract key, with all rows of a (day, contract key) in one task.

    Work on whole keys then sorts or groups after the exchange, where a task holds one partition, and not its whole share of
    the input before it.  ``in_order`` deals out ranges of days and symbols, so the rows can be written by day as they are.
    ``whole_days`` keeps all rows of a symbol's day in one task.

    They are counted first, which for stored tables reads no column.
    """
    key = contract_key_columns()
    # The strike is left out, as Spark deals floating-point keys out once more.
    return dealt(chain, chain.count(), "snapshot_date", "symbol", *([] if whole_days else key[:2]), in_order=in_order).select(*keep, *key)


def latest_versions(chain: DataFrame, keep: list[str], in_order: bool = False, whole_days: bool = False) -> DataFrame:
    """The columns ``keep``, which may be others than those of the raw schema, of each contract key's latest row."""
    keyed = dealt_by_contract(clean_nan(chain), keep, in_order, whole_days)
    latest = Window.partitionBy(*CONTRACT_KEY).orderBy(F.col("ingest_seq").desc())
    return keyed.withColumn("_rank", F.row_number().over(latest)).filter(F.col("_rank") == 1).select(*keep)


# Order of the validation checks; the first failing one is reported.
VALIDATION_REASONS = ["no_expiry", "no_strike", "bad_type", "bad_iv", "bad_size"]


def validation_reason() -> Column:
    """The first check a raw row fails, NULL when it passes them all.

    Missing (NULL or NaN) sizes, IV and spot are not failures; negative values are.
    """
    strike_missing = F.col("strike").isNull() | F.isnan("strike")
    return (
        F.when(F.col("expiry").isNull(), F.lit("no_expiry"))
        .when(strike_missing, F.lit("no_strike"))
        .when(~F.coalesce(F.col("option_type").isin("C", "P"), F.lit(False)), F.lit("bad_type"))
        .when(F.coalesce(F.col("implied_volatility") < 0, F.lit(False)), F.lit("bad_iv"))
        .when(F.coalesce(F.col("volume") < 0, F.lit(False))
              | F.coalesce(F.col("open_interest") < 0, F.lit(False)), F.lit("bad_size"))
    )


def chain_validate(chain: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (valid rows, quarantine of failing rows with their reason).

    Valid rows continue unchanged; the quarantine keeps one row per failing copy.
    """
    tagged = chain.withColumn("_reason", validation_reason())
    valid = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    rejects = tagged.filter(F.col("_reason").isNotNull()).select(
        "ingest_seq", "symbol", "snapshot_date", F.col("_reason").alias("reason"))
    return valid, rejects


def restrict_to_universe(chain: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows whose symbol equals, exactly, a universe symbol (a semi-join; rows never multiply)."""
    return chain.join(universe.select("symbol"), "symbol", "left_semi").select(*chain.columns)


def live_contracts(clean: DataFrame) -> DataFrame:
    """Rows not expired on their snapshot day (dte > 0 calendar days), with dte."""
    dte = F.datediff("expiry", "snapshot_date")
    return (
        clean.withColumn("dte", dte)
        .filter(F.col("dte") > 0)
        .select("symbol", "snapshot_date", "contract_symbol", "expiry", "strike", "option_type",
                F.col("dte").cast("int").alias("dte"))
    )
