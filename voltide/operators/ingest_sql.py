"""Check SQL (DuckDB dialect) for the collection side, used to test the Spark operators.

Numbers are recognised by DuckDB's own TRY_CAST after a decimal-shape check, quotes through
DuckDB's JSON functions: a different route from the Spark expressions.
"""

from voltide.operators.chain_sql import CLEAN_CHAIN_SQL

# Distinct trimmed, upper-cased symbols of non-comment, non-blank list lines.
SYMBOL_UNIVERSE_SQL = r"""
SELECT DISTINCT upper(t) AS symbol
FROM (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM universe_lines) l
WHERE t <> '' AND NOT starts_with(t, '#')
ORDER BY symbol
"""

# regularMarketPrice under the attempt's own symbol key, NULL when anything is unusable.
QUOTE_SPOTS_SQL = """
WITH e AS (
  SELECT fetch_id, symbol,
         CASE WHEN json_valid(quote_json) THEN json_extract(quote_json, '$."' || symbol || '"') END AS entry
  FROM fetch_attempts),
p AS (
  SELECT fetch_id, symbol,
         CASE WHEN json_type(entry) = 'OBJECT' THEN json_extract(entry, '$.regularMarketPrice') END AS price
  FROM e)
SELECT fetch_id, symbol,
       CASE WHEN json_type(price) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(price AS DOUBLE) END AS spot_price
FROM p
"""

SPOT_ATTACH_SQL = f"""
SELECT v.fetch_id, v.row_pos, v.contractSymbol, q.spot_price
FROM vendor_chain_rows v LEFT JOIN ({QUOTE_SPOTS_SQL}) q ON q.fetch_id = v.fetch_id
"""


def _number(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({column} AS DOUBLE) END")


def _date(column: str) -> str:
    return f"TRY_CAST(regexp_extract({column}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([ T].*)?$', 1) AS DATE)"


def conform_sql(attempts_sql: str = "SELECT * FROM fetch_attempts", first_seq_sql: str = "1") -> str:
    """Vendor rows of the given attempts on the raw schema, numbered from first_seq in arrival order."""
    return f"""
SELECT CAST(a.requested_at AS DATE) AS snapshot_date, a.requested_at AS snapshot_ts,
       upper(a.symbol) AS symbol, q.spot_price,
       {_date('v.expiration')} AS expiry,
       {_number('v.strike')} AS strike,
       CASE WHEN starts_with(lower(v.optionType), 'call') THEN 'C' ELSE 'P' END AS option_type,
       {_number('v.bid')} AS bid,
       {_number('v.ask')} AS ask,
       {_number('v.lastPrice')} AS "last",
       {_number('v.volume')} AS volume,
       {_number('v.openInterest')} AS open_interest,
       {_number('v.impliedVolatility')} AS implied_volatility,
       v.inTheMoney AS in_the_money,
       coalesce(v.contractSymbol, '') AS contract_symbol,
       ({first_seq_sql}) - 1 + row_number() OVER (ORDER BY a.requested_at, v.fetch_id, v.row_pos) AS ingest_seq
FROM vendor_chain_rows v
JOIN ({attempts_sql}) a ON a.fetch_id = v.fetch_id
LEFT JOIN ({QUOTE_SPOTS_SQL}) q ON q.fetch_id = v.fetch_id
"""


CHAIN_CONFORM_SQL = conform_sql()

COLLECT_STATUS_SQL = """
WITH n AS (SELECT fetch_id, count(*) AS rows FROM vendor_chain_rows GROUP BY fetch_id)
SELECT a.fetch_id, a.run_id, a.symbol,
       CASE WHEN a.error_text IS NOT NULL THEN 'failed'
            WHEN coalesce(n.rows, 0) > 0 THEN 'success' ELSE 'skipped' END AS status,
       coalesce(n.rows, 0) AS rows
FROM fetch_attempts a LEFT JOIN n ON n.fetch_id = a.fetch_id
"""

RUN_STATUS_COUNTS_SQL = f"""
SELECT run_id,
       count(*) FILTER (WHERE status = 'success') AS success,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'skipped') AS skipped
FROM ({COLLECT_STATUS_SQL}) s
GROUP BY run_id
"""


def _rejects(column: str, parsed: str) -> str:
    return (f"SELECT fetch_id, '{column}' AS \"column\", {column} AS text FROM vendor_chain_rows "
            f"WHERE {column} IS NOT NULL AND ({parsed}) IS NULL")


VENDOR_ROW_REJECTS_SQL = f"""
SELECT fetch_id, "column", count(*) AS rejected, min(text) AS example
FROM ({' UNION ALL '.join(
    [_rejects('expiration', _date('expiration'))]
    + [_rejects(c, _number(c)) for c in
       ['strike', 'bid', 'ask', 'lastPrice', 'volume', 'openInterest', 'impliedVolatility']])}) r
GROUP BY fetch_id, "column"
"""

UNIVERSE_CHAIN_FILTER_SQL = f"""
SELECT * FROM ({CLEAN_CHAIN_SQL}) c
WHERE c.symbol IN (SELECT symbol FROM ({SYMBOL_UNIVERSE_SQL}) u)
"""
