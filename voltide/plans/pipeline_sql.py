"""Check SQL (DuckDB dialect) for the whole jobs: collection merge, backfill, daily run.

Each is composed from the operator-level check queries, so a job is checked against the
same definitions as its parts.
"""

from voltide.operators.chain_sql import RAW_CHAIN_NAN_AS_NULL_SQL, keep_last
from voltide.operators.factors_sql import DERIVE_FACTORS_SQL, factors_of
from voltide.operators.ingest_sql import SYMBOL_UNIVERSE_SQL, conform_sql
from voltide.operators.sessions_sql import align_sql

# Fetches a collection run merges: the universe's symbols, no error.
USABLE_ATTEMPTS_SQL = f"""
SELECT * FROM fetch_attempts
WHERE error_text IS NULL AND upper(symbol) IN (SELECT symbol FROM ({SYMBOL_UNIVERSE_SQL}) u)
"""

# Stored history plus the run's conformed rows, numbered after every stored arrival; keep-last.
SNAPSHOT_COLLECT_SQL = keep_last(
    RAW_CHAIN_NAN_AS_NULL_SQL + "\nUNION ALL\n" + conform_sql(
        USABLE_ATTEMPTS_SQL, "SELECT coalesce(max(ingest_seq), 0) + 1 FROM chain_snapshots"))

# Backfill of the default range returns the freshly derived rows of those dates.
FACTOR_BACKFILL_SQL = f"""
SELECT * FROM ({DERIVE_FACTORS_SQL}) d WHERE date BETWEEN DATE '2024-06-03' AND DATE '2024-06-28'
"""

DAILY_RUN_SQL = align_sql(factors_of(SNAPSHOT_COLLECT_SQL)) + """
SELECT symbol, date, atm_iv_30d, pcr_volume, pcr_oi, total_oi, total_volume FROM al
"""
