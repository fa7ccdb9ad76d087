"""Check SQL (DuckDB dialect) for the analytics over the aligned factor table.

Percentiles are picked by exact rank here (integer arithmetic for the rank), which the Spark
sketch matches exactly while a date holds fewer than 100 values.
"""

from voltide.operators.ingest_sql import SYMBOL_UNIVERSE_SQL
from voltide.operators.sessions_sql import ALIGNED_FACTORS_FROM_CHAIN_SQL

ALIGNED = f"({ALIGNED_FACTORS_FROM_CHAIN_SQL})"

FEATURE_SELECT_SQL = f"""
SELECT a.symbol, a.date, a.atm_iv_30d, a.pcr_volume
FROM {ALIGNED} a WHERE a.symbol IN (SELECT symbol FROM ({SYMBOL_UNIVERSE_SQL}) u)
"""

ROLLING_MEAN_SQL = f"""
SELECT symbol, date, avg(atm_iv_30d) OVER w AS mean_20, CAST(count(atm_iv_30d) OVER w AS INTEGER) AS n_obs
FROM {ALIGNED} a
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

ROLLING_STD_SQL = f"""
SELECT symbol, date, stddev_samp(atm_iv_30d) OVER w AS std_20
FROM {ALIGNED} a
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

FACTOR_ZSCORE_SQL = f"""
SELECT symbol, date,
       CASE WHEN atm_iv_30d IS NOT NULL AND s <> 0 THEN (atm_iv_30d - m) / s END AS z
FROM (
  SELECT symbol, date, atm_iv_30d, avg(atm_iv_30d) OVER w AS m, stddev_samp(atm_iv_30d) OVER w AS s
  FROM {ALIGNED} a
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)) t
"""

FACTOR_CHANGE_SQL = f"""
SELECT symbol, date,
       atm_iv_30d - lag(atm_iv_30d) OVER w AS iv_change,
       total_oi - lag(total_oi) OVER w AS oi_change
FROM {ALIGNED} a
WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""

FACTOR_RATIO_SQL = f"""
SELECT symbol, date, CASE WHEN pcr_oi <> 0 THEN pcr_volume / pcr_oi END AS ratio
FROM {ALIGNED} a
"""

CROSS_SECTIONAL_RANK_SQL = f"""
SELECT symbol, date,
       CAST(rank() OVER (PARTITION BY date ORDER BY atm_iv_30d DESC) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY date) AS INTEGER) AS n
FROM {ALIGNED} a WHERE atm_iv_30d IS NOT NULL
"""

# Rank of percentile p among n ascending values is ceil(p * n), here in integer arithmetic.
FACTOR_PERCENTILES_SQL = f"""
WITH v AS (
  SELECT date, atm_iv_30d AS x,
         row_number() OVER (PARTITION BY date ORDER BY atm_iv_30d) AS r,
         count(*) OVER (PARTITION BY date) AS n
  FROM {ALIGNED} a WHERE atm_iv_30d IS NOT NULL)
SELECT date, any_value(n) AS n,
       max(x) FILTER (WHERE r = (n + 9) // 10) AS p10,
       max(x) FILTER (WHERE r = (n + 1) // 2) AS p50,
       max(x) FILTER (WHERE r = (9 * n + 9) // 10) AS p90
FROM v GROUP BY date
"""

# Exact distinct counts; the Spark sketch must stay within 5% of these.
DISTINCT_CONTRACTS_EXACT_SQL = """
SELECT symbol, count(DISTINCT contract_symbol) AS contracts
FROM chain_snapshots WHERE coalesce(contract_symbol, '') <> ''
GROUP BY symbol
"""
