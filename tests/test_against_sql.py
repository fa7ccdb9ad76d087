"""Every query with a check SQL statement returns the same rows as DuckDB running it.

Both run over the same stored tables: the sf0.01 tables and the small table set that holds
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from frames import assert_same_rows, data_root, duck_for
from voltide.operators import analytics_sql, chain_sql, factors_sql, features_sql, ingest_sql, sessions_sql
from voltide.plans import jobs, pipeline_sql

CASES = {
    "chain_upsert": (jobs.chain_upsert, chain_sql.CLEAN_CHAIN_SQL),
    "stage_roundtrip": (jobs.stage_roundtrip, chain_sql.CLEAN_CHAIN_SQL),
    "live_contracts": (jobs.live_contracts, chain_sql.LIVE_CONTRACTS_SQL),
    "chain_validate": (jobs.chain_validate, chain_sql.CHAIN_VALIDATE_SQL),
    "missing_spot_days": (jobs.missing_spot_days, chain_sql.MISSING_SPOT_DAYS_SQL),
    "chain_profile": (jobs.chain_profile, chain_sql.CHAIN_PROFILE_SQL),
    "duplicate_report": (jobs.duplicate_report, chain_sql.DUPLICATE_REPORT_SQL),
    "late_arrival_days": (jobs.late_arrival_days, chain_sql.LATE_ARRIVAL_DAYS_SQL),
    "contract_history": (jobs.contract_history, chain_sql.CONTRACT_HISTORY_SQL),
    "open_interest_change": (jobs.open_interest_change, chain_sql.OPEN_INTEREST_CHANGE_SQL),
    "file_key_collisions": (jobs.file_key_collisions, chain_sql.FILE_KEY_COLLISIONS_SQL),
    "derive_factors": (jobs.derive_factors, factors_sql.DERIVE_FACTORS_SQL),
    "daily_factors": (jobs.daily_factors, factors_sql.DAILY_FACTORS_AS_STORED_SQL),
    "daily_spot": (jobs.daily_spot, factors_sql.DAILY_SPOT_SQL),
    "atm_iv_by_expiry": (jobs.atm_iv_by_expiry, factors_sql.ATM_IV_BY_EXPIRY_SQL),
    "tenor_bracket": (jobs.tenor_bracket, factors_sql.TENOR_BRACKET_SQL),
    "atm_iv_30d": (jobs.atm_iv_30d, factors_sql.ATM_IV_30D_SQL),
    "pcr_volume": (jobs.pcr_volume, factors_sql.PCR_VOLUME_SQL),
    "pcr_oi": (jobs.pcr_oi, factors_sql.PCR_OI_SQL),
    "total_oi": (jobs.total_oi, factors_sql.TOTAL_OI_SQL),
    "total_volume": (jobs.total_volume, factors_sql.TOTAL_VOLUME_SQL),
    "atm_iv_term_structure": (jobs.atm_iv_term_structure, factors_sql.ATM_IV_TERM_STRUCTURE_SQL),
    "put_call_iv_spread": (jobs.put_call_iv_spread, factors_sql.SIDE_ATM_IV_SQL),
    "trading_sessions": (jobs.trading_sessions, sessions_sql.TRADING_SESSIONS_SQL),
    "factor_dedup": (jobs.factor_dedup, sessions_sql.FACTOR_DEDUP_SQL),
    "normalize_factors": (jobs.normalize_factors, sessions_sql.NORMALIZE_FACTORS_SQL),
    "aligned_factors_from_chain": (jobs.aligned_factors_from_chain, sessions_sql.ALIGNED_FACTORS_FROM_CHAIN_SQL),
    "gap_report": (jobs.gap_report, sessions_sql.GAP_REPORT_SQL),
    "factor_coverage": (jobs.factor_coverage, sessions_sql.FACTOR_COVERAGE_SQL),
    "factor_null_report": (jobs.factor_null_report, sessions_sql.FACTOR_NULL_REPORT_SQL),
    "off_session_snapshots": (jobs.off_session_snapshots, sessions_sql.OFF_SESSION_SNAPSHOTS_SQL),
    "snapshot_coverage": (jobs.snapshot_coverage, sessions_sql.SNAPSHOT_COVERAGE_SQL),
    "symbol_universe": (jobs.symbol_universe, ingest_sql.SYMBOL_UNIVERSE_SQL),
    "quote_spots": (jobs.quote_spots, ingest_sql.QUOTE_SPOTS_SQL),
    "spot_attach": (jobs.spot_attach, ingest_sql.SPOT_ATTACH_SQL),
    "chain_conform": (jobs.chain_conform, ingest_sql.CHAIN_CONFORM_SQL),
    "collect_status": (jobs.collect_status, ingest_sql.COLLECT_STATUS_SQL),
    "run_status_counts": (jobs.run_status_counts, ingest_sql.RUN_STATUS_COUNTS_SQL),
    "vendor_row_rejects": (jobs.vendor_row_rejects, ingest_sql.VENDOR_ROW_REJECTS_SQL),
    "universe_chain_filter": (jobs.universe_chain_filter, ingest_sql.UNIVERSE_CHAIN_FILTER_SQL),
    "feature_series": (jobs.feature_series, features_sql.FEATURE_SERIES_SQL),
    "feature_readback": (jobs.feature_readback, features_sql.FEATURE_READBACK_SQL),
    "instrument_spans": (jobs.instrument_spans, features_sql.INSTRUMENT_SPANS_SQL),
    "calendar_union": (jobs.calendar_union, features_sql.CALENDAR_UNION_SQL),
    "instrument_manifest_read": (jobs.instrument_manifest_read, features_sql.INSTRUMENT_MANIFEST_READ_SQL),
    "instrument_merge": (jobs.instrument_merge, features_sql.INSTRUMENT_MERGE_SQL),
    "export_path_check": (jobs.export_path_check, features_sql.EXPORT_PATH_CHECK_SQL),
    "feature_select": (jobs.feature_select, analytics_sql.FEATURE_SELECT_SQL),
    "rolling_mean": (jobs.rolling_mean, analytics_sql.ROLLING_MEAN_SQL),
    "rolling_std": (jobs.rolling_std, analytics_sql.ROLLING_STD_SQL),
    "factor_zscore": (jobs.factor_zscore, analytics_sql.FACTOR_ZSCORE_SQL),
    "factor_change": (jobs.factor_change, analytics_sql.FACTOR_CHANGE_SQL),
    "factor_ratio": (jobs.factor_ratio, analytics_sql.FACTOR_RATIO_SQL),
    "cross_sectional_rank": (jobs.cross_sectional_rank, analytics_sql.CROSS_SECTIONAL_RANK_SQL),
    "factor_percentiles": (jobs.factor_percentiles, analytics_sql.FACTOR_PERCENTILES_SQL),
    "snapshot_collect": (jobs.snapshot_collect, pipeline_sql.SNAPSHOT_COLLECT_SQL),
    "factor_backfill": (jobs.factor_backfill, pipeline_sql.FACTOR_BACKFILL_SQL),
    "daily_run": (jobs.daily_run, pipeline_sql.DAILY_RUN_SQL),
}

FOLDERS = ["sf0.01", "odd"]


def folder_of(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {path}")
    return path


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("query", sorted(CASES))
def test_query_matches_check_sql(spark, query, folder_name):
    folder = folder_of(folder_name)
    job, sql = CASES[query]
    expected = duck_for(folder).execute(sql).df()
    result = job(spark, folder)
    assert sorted(result.columns) == sorted(expected.columns)
    actual = result.toPandas()
    assert_same_rows(actual, expected, list(expected.columns), rel=1e-7, abs_tol=1e-9)
