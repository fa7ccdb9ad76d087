"""Check SQL (DuckDB dialect) for the feature-store layout, used to test the Spark operators.

Vectors are built with DuckDB's ordered list aggregate and positions with ``row_number``; the
encoded file bytes have no SQL form and are tested by decoding them back instead.
"""

from voltide.operators.sessions_sql import NORMALIZE_FACTORS_SQL

FACTOR_NAMES = ["atm_iv_30d", "pcr_volume", "pcr_oi", "total_oi", "total_volume"]


def _unpivot(source_sql: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT upper(symbol) AS symbol, '{f}' AS factor, date, {f} AS value FROM ({source_sql}) a{i}"
        for i, f in enumerate(FACTOR_NAMES))


FEATURE_SERIES_SQL = f"""
SELECT symbol, factor, min(date) AS start_date, max(date) AS end_date,
       list(coalesce(CAST(value AS FLOAT), 'NaN'::FLOAT) ORDER BY date) AS "values"
FROM ({_unpivot(NORMALIZE_FACTORS_SQL)}) u
GROUP BY symbol, factor
"""

# Reading the files back gives the aligned table unpivoted, narrowed to float32.
FEATURE_READBACK_SQL = f"""
SELECT symbol, factor, date, CAST(CAST(value AS FLOAT) AS DOUBLE) AS value
FROM ({_unpivot(NORMALIZE_FACTORS_SQL)}) u
"""

INSTRUMENT_SPANS_SQL = f"""
SELECT upper(symbol) AS symbol, min(date) AS start_date, max(date) AS end_date
FROM ({NORMALIZE_FACTORS_SQL}) a GROUP BY upper(symbol)
"""

CALENDAR_UNION_SQL = f"""
WITH l AS (
  SELECT strftime(date, '%Y-%m-%d') AS line FROM ({NORMALIZE_FACTORS_SQL}) a
  UNION
  SELECT line FROM manifest_lines WHERE manifest = 'calendar')
SELECT row_number() OVER (ORDER BY line) AS position, line FROM l
"""

INSTRUMENT_MANIFEST_READ_SQL = """
WITH f AS (
  SELECT line_id, string_split(line, chr(9)) AS p FROM manifest_lines WHERE manifest = 'instruments'),
r AS (
  SELECT p[1] AS symbol, p[2] AS start_text, p[3] AS end_text, line_id,
         row_number() OVER (PARTITION BY p[1] ORDER BY line_id DESC) AS rn
  FROM f WHERE len(p) >= 3)
SELECT symbol, start_text, end_text, line_id FROM r WHERE rn = 1
"""

INSTRUMENT_MERGE_SQL = f"""
WITH o AS ({INSTRUMENT_MANIFEST_READ_SQL}),
n AS (
  SELECT symbol, strftime(start_date, '%Y-%m-%d') AS s, strftime(end_date, '%Y-%m-%d') AS e
  FROM ({INSTRUMENT_SPANS_SQL}) x),
m AS (
  SELECT coalesce(o.symbol, n.symbol) AS symbol,
         CASE WHEN o.symbol IS NULL THEN n.s WHEN n.symbol IS NULL THEN o.start_text
              ELSE least(o.start_text, n.s) END AS "start",
         CASE WHEN o.symbol IS NULL THEN n.e WHEN n.symbol IS NULL THEN o.end_text
              ELSE greatest(o.end_text, n.e) END AS "end"
  FROM o FULL OUTER JOIN n ON o.symbol = n.symbol)
SELECT row_number() OVER (ORDER BY symbol) AS position, symbol, "start", "end",
       symbol || chr(9) || "start" || chr(9) || "end" AS line
FROM m
"""

EXPORT_PATH_CHECK_SQL = f"""
WITH s AS (SELECT DISTINCT upper(symbol) AS symbol FROM ({NORMALIZE_FACTORS_SQL}) a),
d AS (SELECT symbol, lower(symbol) AS dir, count(*) OVER (PARTITION BY lower(symbol)) AS n FROM s),
p AS (
  SELECT symbol, dir,
         CASE WHEN contains(dir, '/') OR contains(dir, chr(92)) THEN 'separator'
              WHEN dir IN ('.', '..', '') THEN 'dots'
              WHEN n > 1 THEN 'collision' END AS problem
  FROM d)
SELECT * FROM p WHERE problem IS NOT NULL
"""
