"""Check SQL (DuckDB dialect) for the chain clean-up, used to test the Spark operators.

Each constant is a complete query over the stored tables registered as views under their
own names.  They are written as straightforward row_number / join queries, independent of
the aggregate-based Spark plans they check.
"""

# NaN read as NULL, every raw column.
RAW_CHAIN_NAN_AS_NULL_SQL = """
SELECT snapshot_date, snapshot_ts, symbol,
       CASE WHEN isnan(spot_price) THEN NULL ELSE spot_price END AS spot_price,
       expiry,
       CASE WHEN isnan(strike) THEN NULL ELSE strike END AS strike,
       option_type,
       CASE WHEN isnan(bid) THEN NULL ELSE bid END AS bid,
       CASE WHEN isnan(ask) THEN NULL ELSE ask END AS ask,
       CASE WHEN isnan("last") THEN NULL ELSE "last" END AS "last",
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
       CASE WHEN isnan(open_interest) THEN NULL ELSE open_interest END AS open_interest,
       CASE WHEN isnan(implied_volatility) THEN NULL ELSE implied_volatility END AS implied_volatility,
       in_the_money, contract_symbol, ingest_seq
FROM chain_snapshots
"""

RAW_SELECT = """snapshot_date, snapshot_ts, symbol, spot_price, expiry, strike, option_type, bid, ask,
       "last", volume, open_interest, implied_volatility, in_the_money, contract_symbol, ingest_seq"""


def keep_last(source_sql: str) -> str:
    """Keep-last per (symbol, snapshot_date, contract key) over any raw-schema query."""
    return f"""
SELECT {RAW_SELECT}
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY symbol, snapshot_date,
        CASE WHEN coalesce(contract_symbol, '') <> '' THEN contract_symbol END,
        CASE WHEN coalesce(contract_symbol, '') = '' THEN expiry END,
        CASE WHEN coalesce(contract_symbol, '') = '' THEN strike END,
        CASE WHEN coalesce(contract_symbol, '') = '' THEN option_type END
      ORDER BY ingest_seq DESC) AS rn
  FROM ({source_sql}) raw
) ranked
WHERE rn = 1
"""


# Keep-last per (symbol, snapshot_date, contract key) of the stored chain.
CLEAN_CHAIN_SQL = keep_last(RAW_CHAIN_NAN_AS_NULL_SQL)

LIVE_CONTRACTS_SQL = f"""
SELECT symbol, snapshot_date, contract_symbol, expiry, strike, option_type,
       CAST(date_diff('day', snapshot_date, expiry) AS INTEGER) AS dte
FROM ({CLEAN_CHAIN_SQL}) c
WHERE date_diff('day', snapshot_date, expiry) > 0
"""

CHAIN_VALIDATE_SQL = """
SELECT ingest_seq, symbol, snapshot_date, reason FROM (
  SELECT ingest_seq, symbol, snapshot_date,
    CASE WHEN expiry IS NULL THEN 'no_expiry'
         WHEN strike IS NULL OR isnan(strike) THEN 'no_strike'
         WHEN option_type IS NULL OR option_type NOT IN ('C', 'P') THEN 'bad_type'
         WHEN implied_volatility < 0 THEN 'bad_iv'
         WHEN volume < 0 OR open_interest < 0 THEN 'bad_size'
    END AS reason
  FROM chain_snapshots
) t WHERE reason IS NOT NULL
"""

MISSING_SPOT_DAYS_SQL = f"""
WITH c AS ({CLEAN_CHAIN_SQL}),
f AS (
  SELECT symbol, snapshot_date, spot_price,
         row_number() OVER (PARTITION BY symbol, snapshot_date ORDER BY ingest_seq) AS rn
  FROM c)
SELECT c.symbol, c.snapshot_date AS date, count(c.spot_price) > 0 AS later_spot, count(*) AS rows
FROM c JOIN f ON f.symbol = c.symbol AND f.snapshot_date = c.snapshot_date AND f.rn = 1
WHERE f.spot_price IS NULL
GROUP BY c.symbol, c.snapshot_date
"""

CHAIN_PROFILE_SQL = f"""
WITH c AS ({CLEAN_CHAIN_SQL}),
f AS (
  SELECT symbol, snapshot_date, spot_price IS NULL AS first_spot_null FROM (
    SELECT symbol, snapshot_date, spot_price,
           row_number() OVER (PARTITION BY symbol, snapshot_date ORDER BY ingest_seq) AS rn
    FROM c) t
  WHERE rn = 1)
SELECT c.symbol, c.snapshot_date AS date, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', c.snapshot_date, c.expiry) > 0) AS live,
       count(DISTINCT c.expiry) FILTER (WHERE date_diff('day', c.snapshot_date, c.expiry) > 0) AS expiries,
       count(*) FILTER (WHERE c.option_type = 'C') AS calls,
       count(*) FILTER (WHERE c.option_type = 'P') AS puts,
       count(*) FILTER (WHERE c.implied_volatility IS NULL OR c.implied_volatility <= 0) AS no_iv,
       any_value(f.first_spot_null) AS first_spot_null
FROM c JOIN f ON f.symbol = c.symbol AND f.snapshot_date = c.snapshot_date
GROUP BY c.symbol, c.snapshot_date
"""

DUPLICATE_REPORT_SQL = f"""
WITH r AS (
  SELECT symbol, snapshot_date AS date, count(*) AS raw_rows, count(DISTINCT ingest_seq) AS dseq
  FROM chain_snapshots GROUP BY symbol, snapshot_date),
k AS (SELECT symbol, snapshot_date AS date, count(*) AS kept FROM ({CLEAN_CHAIN_SQL}) c GROUP BY symbol, snapshot_date)
SELECT r.symbol, r.date, r.raw_rows, k.kept AS kept_rows, r.raw_rows - r.dseq AS exact_copies,
       r.raw_rows - k.kept - (r.raw_rows - r.dseq) AS superseded
FROM r JOIN k ON r.symbol = k.symbol AND r.date = k.date
"""

LATE_ARRIVAL_DAYS_SQL = """
WITH dm AS (SELECT symbol, snapshot_date AS date, min(ingest_seq) AS m FROM chain_snapshots GROUP BY symbol, snapshot_date),
th AS (
  SELECT a.symbol, a.date, min(b.m) AS lm
  FROM dm a JOIN dm b ON a.symbol = b.symbol AND b.date > a.date
  GROUP BY a.symbol, a.date)
SELECT c.symbol, c.snapshot_date AS date, count(*) AS late_rows, min(c.ingest_seq) AS first_late_seq
FROM chain_snapshots c JOIN th ON th.symbol = c.symbol AND th.date = c.snapshot_date
WHERE c.ingest_seq > th.lm
GROUP BY c.symbol, c.snapshot_date
"""

CONTRACT_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, contract_symbol ORDER BY snapshot_date DESC) AS rn
  FROM ({CLEAN_CHAIN_SQL}) c
  WHERE coalesce(contract_symbol, '') <> '')
SELECT symbol, contract_symbol, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(DISTINCT snapshot_date) AS days,
       max(open_interest) FILTER (WHERE rn = 1) AS last_open_interest,
       max(expiry) FILTER (WHERE rn = 1) AS expiry,
       max(strike) FILTER (WHERE rn = 1) AS strike,
       max(option_type) FILTER (WHERE rn = 1) AS option_type
FROM r GROUP BY symbol, contract_symbol
"""

OPEN_INTEREST_CHANGE_SQL = f"""
SELECT symbol, contract_symbol, snapshot_date AS date,
       lag(snapshot_date) OVER w AS prev_date,
       open_interest - lag(open_interest) OVER w AS oi_change
FROM ({CLEAN_CHAIN_SQL}) c
WHERE coalesce(contract_symbol, '') <> ''
WINDOW w AS (PARTITION BY symbol, contract_symbol ORDER BY snapshot_date)
"""

FILE_KEY_COLLISIONS_SQL = """
WITH s AS (SELECT DISTINCT symbol, translate(upper(symbol), './', '__') AS file_key FROM chain_snapshots),
k AS (SELECT file_key, count(*) AS n FROM s GROUP BY file_key HAVING count(*) > 1)
SELECT s.symbol, s.file_key, k.n AS n_symbols FROM s JOIN k ON s.file_key = k.file_key
"""
