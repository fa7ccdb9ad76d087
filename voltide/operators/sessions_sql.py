"""Check SQL (DuckDB dialect) for sessions, factor-file clean-up and alignment.

Alignment here is a BETWEEN join of each symbol's span against the session list, a different
construction from the Spark plan (exploded spans equi-joined to broadcast sessions).
"""

from voltide.operators.factors_sql import DERIVE_FACTORS_SQL

# Weekdays of the closure table's whole years that are not closures.
TRADING_SESSIONS_SQL = """
WITH b AS (
  SELECT make_date(min(year(closure_date)), 1, 1) AS s, make_date(max(year(closure_date)), 12, 31) AS e
  FROM exchange_closures),
d AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT date FROM d
WHERE isodow(date) < 6 AND date NOT IN (SELECT closure_date FROM exchange_closures)
"""

FACTOR_DEDUP_SQL = """
WITH fs AS (
  SELECT file_name, symbol FROM (
    SELECT file_name, symbol, row_number() OVER (PARTITION BY file_name ORDER BY row_num) AS rn
    FROM factor_rows WHERE symbol IS NOT NULL) t
  WHERE rn = 1),
p AS (
  SELECT f.file_name, f.row_num,
         TRY_CAST(regexp_extract(f."date", '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1) AS DATE) AS d,
         coalesce(f.symbol, fs.symbol, upper(regexp_replace(f.file_name, '\\.csv$', ''))) AS sym,
         CASE WHEN isnan(f.atm_iv_30d) THEN NULL ELSE f.atm_iv_30d END AS atm_iv_30d,
         CASE WHEN isnan(f.pcr_volume) THEN NULL ELSE f.pcr_volume END AS pcr_volume,
         CASE WHEN isnan(f.pcr_oi) THEN NULL ELSE f.pcr_oi END AS pcr_oi,
         CASE WHEN isnan(f.total_oi) THEN NULL ELSE f.total_oi END AS total_oi,
         CASE WHEN isnan(f.total_volume) THEN NULL ELSE f.total_volume END AS total_volume
  FROM factor_rows f LEFT JOIN fs ON f.file_name = fs.file_name),
k AS (
  SELECT *, row_number() OVER (PARTITION BY sym, d ORDER BY file_name DESC, row_num DESC) AS rn
  FROM p WHERE d IS NOT NULL)
SELECT sym AS symbol, d AS date, atm_iv_30d, pcr_volume, pcr_oi, total_oi, total_volume
FROM k WHERE rn = 1
"""


def align_sql(factors_sql: str, extra: str = "") -> str:
    """Session grid over each symbol's span, left-joined to a factor query."""
    return f"""
WITH dd AS ({factors_sql}),
sess AS ({TRADING_SESSIONS_SQL}),
sp AS (SELECT symbol, min(date) AS f, max(date) AS l FROM dd GROUP BY symbol),
al AS (
  SELECT sp.symbol, s.date, dd.symbol IS NULL AS is_gap,
         dd.atm_iv_30d, dd.pcr_volume, dd.pcr_oi, dd.total_oi, dd.total_volume
  FROM sp JOIN sess s ON s.date BETWEEN sp.f AND sp.l
  LEFT JOIN dd ON dd.symbol = sp.symbol AND dd.date = s.date){extra}"""


NORMALIZE_FACTORS_SQL = align_sql(FACTOR_DEDUP_SQL) + """
SELECT symbol, date, atm_iv_30d, pcr_volume, pcr_oi, total_oi, total_volume FROM al
"""

ALIGNED_FACTORS_FROM_CHAIN_SQL = align_sql(DERIVE_FACTORS_SQL) + """
SELECT symbol, date, atm_iv_30d, pcr_volume, pcr_oi, total_oi, total_volume FROM al
"""

GAP_REPORT_SQL = align_sql(FACTOR_DEDUP_SQL) + """
SELECT symbol, date FROM al WHERE is_gap
"""

FACTOR_COVERAGE_SQL = align_sql(FACTOR_DEDUP_SQL, """,
a AS (
  SELECT symbol, count(*) AS sessions, count(*) FILTER (WHERE NOT is_gap) AS filled,
         count(*) FILTER (WHERE atm_iv_30d IS NULL AND pcr_volume IS NULL AND pcr_oi IS NULL
                          AND total_oi IS NULL AND total_volume IS NULL) AS all_null
  FROM al GROUP BY symbol),
o AS (
  SELECT symbol, min(date) AS first_date, max(date) AS last_date,
         count(*) FILTER (WHERE date NOT IN (SELECT date FROM sess)) AS off_session
  FROM dd GROUP BY symbol)""") + """
SELECT o.symbol, o.first_date, o.last_date, coalesce(a.sessions, 0) AS sessions,
       coalesce(a.filled, 0) AS filled, coalesce(a.sessions, 0) - coalesce(a.filled, 0) AS gaps,
       o.off_session, coalesce(a.all_null, 0) AS all_null
FROM o LEFT JOIN a ON a.symbol = o.symbol
"""


def _null_counts(factor: str) -> str:
    return (f"SELECT symbol, '{factor}' AS factor, count(*) AS sessions, "
            f"count(*) FILTER (WHERE {factor} IS NULL) AS nulls FROM al GROUP BY symbol")


FACTOR_NULL_REPORT_SQL = align_sql(FACTOR_DEDUP_SQL) + "\n" + "\nUNION ALL\n".join(
    _null_counts(f) for f in ["atm_iv_30d", "pcr_volume", "pcr_oi", "total_oi", "total_volume"])

OFF_SESSION_SNAPSHOTS_SQL = """
WITH d AS (
  SELECT symbol, snapshot_date AS date, count(*) AS rows
  FROM (SELECT DISTINCT symbol, snapshot_date,
               CASE WHEN coalesce(contract_symbol, '') <> '' THEN contract_symbol END AS k1,
               CASE WHEN coalesce(contract_symbol, '') = '' THEN expiry END AS k2,
               CASE WHEN coalesce(contract_symbol, '') = '' THEN
                    CASE WHEN isnan(strike) THEN NULL ELSE strike END END AS k3,
               CASE WHEN coalesce(contract_symbol, '') = '' THEN option_type END AS k4
        FROM chain_snapshots) keys
  GROUP BY symbol, snapshot_date),
x AS (SELECT closure_date, min(reason) AS reason FROM exchange_closures GROUP BY closure_date)
SELECT d.symbol, d.date, d.rows,
       CASE isodow(d.date) WHEN 6 THEN 'Sat' WHEN 7 THEN 'Sun' ELSE x.reason END AS weekday
FROM d LEFT JOIN x ON x.closure_date = d.date
WHERE isodow(d.date) >= 6 OR x.closure_date IS NOT NULL
"""

SNAPSHOT_COVERAGE_SQL = f"""
WITH sess AS ({TRADING_SESSIONS_SQL}),
d AS (SELECT DISTINCT symbol, snapshot_date AS date FROM chain_snapshots),
sp AS (SELECT symbol, min(date) AS f, max(date) AS l, count(*) AS days FROM d GROUP BY symbol),
g AS (
  SELECT sp.symbol, s.date, d.date IS NOT NULL AS seen
  FROM sp JOIN sess s ON s.date BETWEEN sp.f AND sp.l
  LEFT JOIN d ON d.symbol = sp.symbol AND d.date = s.date)
SELECT sp.symbol, sp.f AS first_date, sp.l AS last_date, sp.days,
       coalesce(count(g.date), 0) AS sessions,
       coalesce(count(g.date) FILTER (WHERE NOT g.seen), 0) AS missed
FROM sp LEFT JOIN g ON g.symbol = sp.symbol
GROUP BY sp.symbol, sp.f, sp.l, sp.days
"""
