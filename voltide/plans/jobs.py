"""Runnable jobs over a folder of stored tables: each takes (spark, folder) -> DataFrame.

``folder`` holds the stored Parquet tables (``chain_snapshots``, ``fetch_attempts``,
``vendor_chain_rows``, ``factor_rows``, ``universe_lines``, ``manifest_lines``,
``exchange_closures``).  Jobs that write (histories, factor tables, feature files,
quarantines) write under a fresh folder in the session's checkpoint directory and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.operators import (analytics, chain, factors, features, forecast, impliedvol, ingest, positioning, reports,
                               returns, sessions, straddles, summaries, surface)
from voltide.operators import quotes as prices
from voltide.plans import dataset, export, pipeline
from voltide.schemas import FACTOR_NAMES
from voltide.session import stored, work_dir
from voltide.sources import stage, tables
from voltide.sources.featurefiles import write_files

# --- shared inputs -----------------------------------------------------------------------


def clean_chain(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The stored raw chain after NaN clean-up and keep-last per contract key."""
    return chain.chain_upsert(tables.chain_snapshots(spark, folder), columns)


def aligned_from_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Daily factors of the clean chain, aligned to exchange sessions per symbol."""
    derived = factors.derive_factors(tables.chain_snapshots(spark, folder))
    return pipeline.align_to_sessions(derived, tables.exchange_closures(spark, folder))


def normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded factor rows, de-duplicated and aligned to sessions."""
    return sessions.normalize_factors(tables.factor_rows(spark, folder), tables.exchange_closures(spark, folder))


# --- chain clean-up and reports ----------------------------------------------------------


def chain_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return clean_chain(spark, folder)


def chain_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of raw rows no factor can use; the quarantine is written, valid rows go on."""
    _, rejects = chain.chain_validate(tables.chain_snapshots(spark, folder))
    path = work_dir(spark, "quarantine") + "/chain_rejects"
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def universe_chain_filter(spark: SparkSession, folder: str) -> DataFrame:
    universe = ingest.symbol_universe(tables.universe_lines(spark, folder))
    return chain.restrict_to_universe(clean_chain(spark, folder), universe)


def live_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return chain.live_contracts(clean_chain(spark, folder, ["contract_symbol", "expiry", "strike", "option_type"]))


def chain_profile(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["expiry", "option_type", "implied_volatility", "spot_price"]
    return reports.chain_profile(clean_chain(spark, folder, cols))


def missing_spot_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.missing_spot_days(clean_chain(spark, folder, ["spot_price"]))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_report(tables.chain_snapshots(spark, folder))


def late_arrival_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_arrival_days(tables.chain_snapshots(spark, folder))


def contract_history(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["contract_symbol", "open_interest", "expiry", "strike", "option_type"]
    return reports.contract_history(clean_chain(spark, folder, cols))


def open_interest_change(spark: SparkSession, folder: str) -> DataFrame:
    return reports.open_interest_change(clean_chain(spark, folder, ["contract_symbol", "open_interest"]))


def approx_distinct_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_contracts(tables.chain_snapshots(spark, folder))


def file_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.file_key_collisions(tables.chain_snapshots(spark, folder))


def off_session_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.off_session_snapshots(clean_chain(spark, folder, []), tables.exchange_closures(spark, folder))


def snapshot_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.snapshot_coverage(tables.chain_snapshots(spark, folder), tables.exchange_closures(spark, folder))


def stage_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean chain as one headed CSV per symbol and read the folder back."""
    path = work_dir(spark, "stage") + "/raw"
    # With whole days together, a symbol's rows are alike where they lie next to each other, so its file's task reads less.
    stage.write_stage_csv(chain.chain_upsert(tables.chain_snapshots(spark, folder), whole_days=True), path)
    return stage.read_stage_csv(spark, path)


# --- factors -----------------------------------------------------------------------------


def derive_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Derive command: daily factors over all stored history, written and read back."""
    path = work_dir(spark, "derived") + "/factors"
    return pipeline.derive_and_store(tables.chain_snapshots(spark, folder), path)


def daily_factors(spark: SparkSession, folder: str) -> DataFrame:
    return factors.daily_factors_as_stored(tables.chain_snapshots(spark, folder))


def daily_spot(spark: SparkSession, folder: str) -> DataFrame:
    return factors.daily_spot(clean_chain(spark, folder, ["spot_price"]))


def atm_iv_by_expiry(spark: SparkSession, folder: str) -> DataFrame:
    return factors.atm_iv_by_expiry(clean_chain(spark, folder, factors.FACTOR_INPUT_COLUMNS))


def tenor_bracket(spark: SparkSession, folder: str) -> DataFrame:
    return factors.tenor_bracket(clean_chain(spark, folder, factors.FACTOR_INPUT_COLUMNS))


def atm_iv_term_structure(spark: SparkSession, folder: str) -> DataFrame:
    """ATM implied volatility at 30, 60, 90 and 180 days per symbol-day of the clean chain."""
    return factors.atm_iv_term_structure(clean_chain(spark, folder, factors.FACTOR_INPUT_COLUMNS))


def put_call_iv_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Call and put ATM implied volatility at 30 days per symbol-day, and put minus call."""
    return factors.side_atm_iv(clean_chain(spark, folder, factors.FACTOR_INPUT_COLUMNS))


def _factor(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return factors.single_factor(clean_chain(spark, folder, factors.FACTOR_INPUT_COLUMNS), name)


def atm_iv_30d(spark: SparkSession, folder: str) -> DataFrame:
    return _factor(spark, folder, "atm_iv_30d")


def pcr_volume(spark: SparkSession, folder: str) -> DataFrame:
    return _factor(spark, folder, "pcr_volume")


def pcr_oi(spark: SparkSession, folder: str) -> DataFrame:
    return _factor(spark, folder, "pcr_oi")


def total_oi(spark: SparkSession, folder: str) -> DataFrame:
    return _factor(spark, folder, "total_oi")


def total_volume(spark: SparkSession, folder: str) -> DataFrame:
    return _factor(spark, folder, "total_volume")


def factor_backfill(spark: SparkSession, folder: str, start: dt.date = dt.date(2024, 6, 3),
                    end: dt.date = dt.date(2024, 6, 28), factors_path: str | None = None) -> DataFrame:
    """Recompute one date range of a stored factor table (built first when not given)."""
    history = tables.chain_snapshots(spark, folder)
    if factors_path is None:
        factors_path = work_dir(spark, "derived") + "/factors"
        pipeline.derive_and_store(history, factors_path)
    return pipeline.factor_backfill(history, factors_path, start, end)


def implied_vol_solve(spark: SparkSession, folder: str) -> DataFrame:
    return impliedvol.implied_vol_solve(chain.chain_upsert(tables.chain_snapshots(spark, folder), whole_days=True))


# --- calendar ----------------------------------------------------------------------------


def trading_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.trading_sessions(tables.exchange_closures(spark, folder))


def factor_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.factor_dedup(tables.factor_rows(spark, folder))


def normalize_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize command: aligned factor table written (date order per symbol) and read back."""
    path = work_dir(spark, "normalized") + "/aligned"
    return pipeline.normalize_and_store(tables.factor_rows(spark, folder),
                                        tables.exchange_closures(spark, folder), path)


def aligned_factors_from_chain(spark: SparkSession, folder: str) -> DataFrame:
    return aligned_from_chain(spark, folder)


def gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.gap_report(tables.factor_rows(spark, folder), tables.exchange_closures(spark, folder))


def factor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.factor_coverage(tables.factor_rows(spark, folder), tables.exchange_closures(spark, folder))


def factor_null_report(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.factor_null_report(normalized(spark, folder))


# --- collection ---------------------------------------------------------------------------


def symbol_universe(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.symbol_universe(tables.universe_lines(spark, folder))


def quote_spots(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.quote_spots(tables.fetch_attempts(spark, folder))


def spot_attach(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.spot_attach(tables.vendor_chain_rows(spark, folder), tables.fetch_attempts(spark, folder))


def chain_conform(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.chain_conform(tables.vendor_chain_rows(spark, folder), tables.fetch_attempts(spark, folder))


def collect_status(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.collect_status(tables.fetch_attempts(spark, folder), tables.vendor_chain_rows(spark, folder))


def run_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.run_status_counts(tables.fetch_attempts(spark, folder), tables.vendor_chain_rows(spark, folder))


def vendor_row_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch and column, landed values conforming turns into NULL; written beside the conformed rows."""
    work = work_dir(spark, "conformed")
    chain_conform(spark, folder).write.parquet(f"{work}/rows")
    path = f"{work}/vendor_rejects"
    ingest.vendor_row_rejects(tables.vendor_chain_rows(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def snapshot_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Collection run: merged raw chain history (written), status counts written beside it."""
    work = work_dir(spark, "collect")
    pipeline.store_history(tables.chain_snapshots(spark, folder), f"{work}/raw")
    result = pipeline.snapshot_collect(
        tables.universe_lines(spark, folder), tables.fetch_attempts(spark, folder),
        tables.vendor_chain_rows(spark, folder), f"{work}/raw")
    result.counts.write.mode("overwrite").parquet(f"{work}/status_counts")
    return result.history


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled run: collect, derive, normalize and overlay-export; returns the aligned table."""
    work = work_dir(spark, "daily")
    pipeline.store_history(tables.chain_snapshots(spark, folder), f"{work}/raw")
    result = pipeline.daily_run(
        spark, tables.universe_lines(spark, folder), tables.fetch_attempts(spark, folder),
        tables.vendor_chain_rows(spark, folder), tables.exchange_closures(spark, folder), work,
        export_root=f"{work}/dataset", existing_manifests=tables.manifest_lines(spark, folder))
    result.collect.counts.write.mode("overwrite").parquet(f"{work}/status_counts")
    return result.aligned


# --- export and the feature layout --------------------------------------------------------


def feature_series(spark: SparkSession, folder: str) -> DataFrame:
    return features.feature_series(normalized(spark, folder))


def feature_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Every encoded feature vector; those with safe paths are written under a fresh dataset folder."""
    return _written_bins(spark, folder)[0].select("symbol", "factor", "path", "content_hex")


def _written_bins(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, str]:
    """All encoded vectors, those of them that are now files, and the files' root."""
    bins = stored(features.feature_bins(features.feature_series(normalized(spark, folder))), "bins")
    safe = features.without_flagged(bins, features.export_path_check(bins))
    root = work_dir(spark, "features")
    write_files(safe, root)
    return bins, safe, root


def calendar_union(spark: SparkSession, folder: str) -> DataFrame:
    return features.calendar_union(normalized(spark, folder), tables.manifest_lines(spark, folder))


def instrument_spans(spark: SparkSession, folder: str) -> DataFrame:
    return features.instrument_spans(normalized(spark, folder))


def instrument_manifest_read(spark: SparkSession, folder: str) -> DataFrame:
    return features.instrument_manifest_read(tables.manifest_lines(spark, folder))


def instrument_merge(spark: SparkSession, folder: str) -> DataFrame:
    spans = features.instrument_spans(normalized(spark, folder))
    return features.instrument_merge(spans, tables.manifest_lines(spark, folder))


def export_path_check(spark: SparkSession, folder: str) -> DataFrame:
    return features.export_path_check(normalized(spark, folder))


def export_features_create(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "dataset")
    return export.export_dataset(normalized(spark, folder), root, "create").files


def export_features_overlay(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "dataset")
    return export.export_dataset(normalized(spark, folder), root, "overlay",
                                 tables.manifest_lines(spark, folder)).files


def feature_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature files, read them back from storage and decode them to a dated table.

    Vectors whose paths are unsafe have no file; their encoded bytes are decoded as they are.
    """
    bins, safe, root = _written_bins(spark, folder)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root) \
        .select(F.substring_index("path", "/features/", -1).alias("rest"), "content") \
        .select(F.concat(F.lit("features/"), "rest").alias("path"), "content")
    unsafe = bins.join(safe.select("path"), "path", "left_anti").select("path", "content")
    return features.feature_readback(files.union(unsafe),
                                     bins.select("path", "symbol", "factor", "start_date"),
                                     sessions.trading_sessions(tables.exchange_closures(spark, folder)))


# --- analytics over the aligned table -----------------------------------------------------


def feature_select(spark: SparkSession, folder: str) -> DataFrame:
    universe = ingest.symbol_universe(tables.universe_lines(spark, folder))
    return analytics.feature_select(aligned_from_chain(spark, folder), universe)


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_mean(aligned_from_chain(spark, folder))


def rolling_std(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_std(aligned_from_chain(spark, folder))


def factor_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.factor_zscore(aligned_from_chain(spark, folder))


def factor_change(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.factor_change(aligned_from_chain(spark, folder))


def factor_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.factor_ratio(aligned_from_chain(spark, folder))


def cross_sectional_rank(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cross_sectional_rank(aligned_from_chain(spark, folder))


def factor_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.factor_percentiles(aligned_from_chain(spark, folder))


def _spots(spark: SparkSession, folder: str) -> DataFrame:
    return daily_spot(spark, folder).withColumnRenamed("spot_price", "spot")


def volatility_premium(spark: SparkSession, folder: str) -> DataFrame:
    """What options charge above the underlying's recent movement."""
    return analytics.volatility_premium(aligned_from_chain(spark, folder), _spots(spark, folder))


def stale_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor chains that repeat the previous snapshot day's quotes."""
    return reports.stale_quotes(clean_chain(spark, folder))


def quantile_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Next-session return of each factor's highest fifth of symbols against its lowest."""
    return returns.quantile_backtest(aligned_from_chain(spark, folder), _spots(spark, folder))


def factor_ic(spark: SparkSession, folder: str) -> DataFrame:
    """Rank correlation of each factor with coming returns; its mean and deviation are written beside it."""
    correlations = stored(returns.factor_ic(aligned_from_chain(spark, folder), _spots(spark, folder)), "factor-ic")
    returns.ic_summary(correlations).write.parquet(work_dir(spark, "factor-ic-summary"))
    return correlations


def factor_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded daily factors against those recomputed from the raw chain."""
    return returns.factor_reconcile(factor_dedup(spark, folder), factors.derive_factors(tables.chain_snapshots(spark, folder)))


def straddle_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Selling an at-the-money straddle every month and holding it to expiry; a summary is written beside the sales."""
    columns = [*factors.FACTOR_INPUT_COLUMNS, "bid"]
    days = stored(straddles.straddle_days(clean_chain(spark, folder, columns)), "straddle-days")
    sales = stored(straddles.straddle_backtest(days), "straddle-sales")
    straddles.straddle_summary(sales).write.parquet(work_dir(spark, "straddle-summary"))
    return sales


def iv_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """At-the-money volatility five sessions ahead, tested on months not learned from; errors are written beside it."""
    examples = stored(forecast.forecast_examples(aligned_from_chain(spark, folder)), "forecast-examples")
    forecasts = stored(forecast.iv_forecast(examples), "forecasts")
    forecast.forecast_errors(forecasts).write.parquet(work_dir(spark, "forecast-errors"))
    return forecasts


# --- one day's chain ----------------------------------------------------------------------


def vol_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Implied volatility by tenor and moneyness."""
    return surface.vol_surface(clean_chain(spark, folder, ["spot_price", "expiry", "strike", "implied_volatility"]))


def implied_carry(spark: SparkSession, folder: str) -> DataFrame:
    """Forward, discount factor and carry that quotes imply."""
    return surface.implied_carry(clean_chain(spark, folder, ["spot_price", "expiry", "strike", "option_type", "bid", "ask"]))


def gamma_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """How much option hedging changes when the underlying moves one percent."""
    cols = ["spot_price", "expiry", "strike", "option_type", "implied_volatility", "open_interest"]
    return surface.gamma_exposure(clean_chain(spark, folder, cols))


# --- exported datasets --------------------------------------------------------------------


def dataset_features(spark: SparkSession, folder: str) -> DataFrame:
    """Export the aligned factors, then answer a model's factor requests from the files alone."""
    root = work_dir(spark, "dataset")
    export.export_dataset(aligned_from_chain(spark, folder), root, "create")
    universe = ingest.symbol_universe(tables.universe_lines(spark, folder))
    return analytics.model_features(dataset.read_dataset(spark, root, universe, ["atm_iv_30d", "pcr_volume", "pcr_oi"]))


def dataset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Overlay the loaded factors on the existing manifests and check the files against them."""
    root = work_dir(spark, "dataset")
    export.export_dataset(normalized(spark, folder), root, "overlay", tables.manifest_lines(spark, folder))
    return dataset.dataset_audit(spark, root)


# --- factors with callers' prices and callers' own factors ---------------------------------


def factors_from_quotes(spark: SparkSession, folder: str, quotes: DataFrame | None = None) -> DataFrame:
    """Daily factors of the merged history at each symbol's latest known quote; the priced chain is written.

    ``quotes`` (symbol, quote_ts, price) may come from anywhere; by default they are those of the chain and the fetches.
    """
    if quotes is None:
        quotes = prices.spot_quotes(tables.chain_snapshots(spark, folder), tables.fetch_attempts(spark, folder))
    history = snapshot_collect(spark, folder)
    priced = prices.priced_chain(chain.chain_upsert(history, whole_days=True), quotes, history)
    return prices.factors_at_quotes(stored(priced, "priced-chain"))


def custom_factors(spark: SparkSession, folder: str,
                   own: tuple[factors.Factor, ...] = positioning.POSITION_FACTORS) -> DataFrame:
    """The five built-in factors and the caller's own, aligned to exchange sessions."""
    derived = factors.derive_factors(tables.chain_snapshots(spark, folder), own=own)
    return pipeline.align_to_sessions(derived, tables.exchange_closures(spark, folder), [*FACTOR_NAMES, *(f.name for f in own)])


def factor_switch(spark: SparkSession, folder: str) -> DataFrame:
    """One session-aligned history from loaded and recomputed factors, the recomputed ones first; written."""
    joined = sessions.switched_factors(sessions.factor_dedup(tables.factor_rows(spark, folder)),
                                       factors.derive_factors(tables.chain_snapshots(spark, folder)), tables.exchange_closures(spark, folder))
    return stored(joined, "switched-factors")


# --- positions and activity ------------------------------------------------------------------


def pcr_volume_14d(spark: SparkSession, folder: str) -> DataFrame:
    return positioning.put_call_ratio_over_days(clean_chain(spark, folder, factors.FACTOR_INPUT_COLUMNS))


def unusual_volume(spark: SparkSession, folder: str) -> DataFrame:
    return positioning.unusual_volume(clean_chain(spark, folder, ["contract_symbol", "volume", "open_interest"]))


def listed_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return positioning.listed_contracts(clean_chain(spark, folder, ["contract_symbol"]),
                                        sessions.trading_sessions(tables.exchange_closures(spark, folder)))


def open_interest_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return positioning.open_interest_breakdown(
        clean_chain(spark, folder, ["spot_price", "expiry", "strike", "option_type", "open_interest"]))


def range_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts and volatility quantiles per month and over all dates, from one stored summary per symbol-day."""
    daily = stored(summaries.daily_summaries(clean_chain(spark, folder, ["contract_symbol", "implied_volatility"])), "day-summaries")
    return summaries.range_summaries(daily, summaries.monthly_ranges(daily))
