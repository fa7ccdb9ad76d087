"""Check SQL (DuckDB dialect) for the daily factors, used to test the Spark operators.

The derivation here joins per-expiry ATM values back to the bracket, picking strikes with
row_number, which is a different construction from the Spark aggregation levels.
"""

from voltide.operators.chain_sql import CLEAN_CHAIN_SQL, RAW_CHAIN_NAN_AS_NULL_SQL


def _factor_parts(chain_sql: str) -> str:
    """CTEs over a chain: rows with the day's first spot, per-expiry ATM IV, per-day sums."""
    return f"""
r AS (
  SELECT symbol, snapshot_date AS date, ingest_seq AS seq, spot_price AS spot,
         date_diff('day', snapshot_date, expiry) AS dte, strike, option_type,
         implied_volatility AS iv, volume, open_interest
  FROM ({chain_sql}) ch
),
first_spot AS (
  SELECT symbol, date, spot FROM (
    SELECT symbol, date, spot, row_number() OVER (PARTITION BY symbol, date ORDER BY seq) AS rn
    FROM r) t
  WHERE rn = 1 AND spot IS NOT NULL
),
rs AS (
  SELECT r.symbol, r.date, r.seq, f.spot AS s, r.dte, r.strike, r.option_type, r.iv,
         r.volume, r.open_interest
  FROM r JOIN first_spot f ON r.symbol = f.symbol AND r.date = f.date
),
usable AS (SELECT * FROM rs WHERE dte > 0 AND iv > 0 AND strike IS NOT NULL),
pick AS (
  SELECT symbol, date, dte, strike FROM (
    SELECT symbol, date, dte, strike,
           row_number() OVER (PARTITION BY symbol, date, dte ORDER BY abs(strike - s), seq) AS rn
    FROM usable) t
  WHERE rn = 1
),
atm AS (
  SELECT u.symbol, u.date, u.dte, max(u.strike) AS atm_strike, avg(u.iv) AS atm_iv
  FROM usable u JOIN pick p
    ON u.symbol = p.symbol AND u.date = p.date AND u.dte = p.dte AND u.strike = p.strike
  GROUP BY u.symbol, u.date, u.dte
),
days AS (
  SELECT symbol, date,
    count(*) FILTER (WHERE dte > 0) AS live_n,
    max(dte) FILTER (WHERE dte > 0 AND dte <= 30) AS lo,
    min(dte) FILTER (WHERE dte > 30) AS hi,
    sum(volume) FILTER (WHERE dte > 0 AND dte <= 180 AND option_type = 'C') AS cv,
    sum(volume) FILTER (WHERE dte > 0 AND dte <= 180 AND option_type = 'P') AS pv,
    sum(open_interest) FILTER (WHERE dte > 0 AND dte <= 180 AND option_type = 'C') AS co,
    sum(open_interest) FILTER (WHERE dte > 0 AND dte <= 180 AND option_type = 'P') AS po,
    sum(volume) FILTER (WHERE dte > 0) AS tv,
    sum(open_interest) FILTER (WHERE dte > 0) AS toi
  FROM rs GROUP BY symbol, date
),
j AS (
  SELECT d.*, a.atm_iv AS iv_lo, b.atm_iv AS iv_hi
  FROM days d
  LEFT JOIN atm a ON a.symbol = d.symbol AND a.date = d.date AND a.dte = d.lo
  LEFT JOIN atm b ON b.symbol = d.symbol AND b.date = d.date AND b.dte = d.hi
),
factors AS (
  SELECT symbol, date,
    CAST(CASE WHEN live_n > 0 THEN coalesce(iv_lo + (30.0 - lo) / (hi - lo) * (iv_hi - iv_lo),
                                            iv_lo, iv_hi) END AS DOUBLE) AS atm_iv_30d,
    CAST(CASE WHEN live_n > 0 THEN coalesce(pv, 0) / nullif(cv, 0) END AS DOUBLE) AS pcr_volume,
    CAST(CASE WHEN live_n > 0 THEN coalesce(po, 0) / nullif(co, 0) END AS DOUBLE) AS pcr_oi,
    CAST(CASE WHEN live_n > 0 THEN coalesce(toi, 0) END AS DOUBLE) AS total_oi,
    CAST(CASE WHEN live_n > 0 THEN coalesce(tv, 0) END AS DOUBLE) AS total_volume
  FROM j
)"""


def factors_of(chain_sql: str) -> str:
    """The five daily factors of any raw-schema chain query."""
    return f"""
WITH {_factor_parts(chain_sql)}
SELECT symbol, date, atm_iv_30d, pcr_volume, pcr_oi, total_oi, total_volume FROM factors
"""


DERIVE_FACTORS_SQL = factors_of(CLEAN_CHAIN_SQL)

DAILY_FACTORS_AS_STORED_SQL = factors_of(RAW_CHAIN_NAN_AS_NULL_SQL)

DAILY_SPOT_SQL = f"""
WITH {_factor_parts(CLEAN_CHAIN_SQL)}
SELECT symbol, date, spot AS spot_price FROM first_spot
"""

ATM_IV_BY_EXPIRY_SQL = f"""
WITH {_factor_parts(CLEAN_CHAIN_SQL)},
live_expiries AS (SELECT DISTINCT symbol, date, dte FROM rs WHERE dte > 0)
SELECT e.symbol, e.date, CAST(e.dte AS INTEGER) AS dte, a.atm_strike, a.atm_iv
FROM live_expiries e
LEFT JOIN atm a ON a.symbol = e.symbol AND a.date = e.date AND a.dte = e.dte
"""

TENOR_BRACKET_SQL = f"""
WITH {_factor_parts(CLEAN_CHAIN_SQL)}
SELECT symbol, date, CAST(lo AS INTEGER) AS lo, CAST(hi AS INTEGER) AS hi
FROM days WHERE live_n > 0
"""


def single_factor_sql(name: str) -> str:
    """One factor column per symbol-day of the clean chain."""
    return f"""
WITH {_factor_parts(CLEAN_CHAIN_SQL)}
SELECT symbol, date, {name} FROM factors
"""


ATM_IV_30D_SQL = single_factor_sql("atm_iv_30d")
PCR_VOLUME_SQL = single_factor_sql("pcr_volume")
PCR_OI_SQL = single_factor_sql("pcr_oi")
TOTAL_OI_SQL = single_factor_sql("total_oi")
TOTAL_VOLUME_SQL = single_factor_sql("total_volume")


def term_structure_sql(horizons: tuple[int, ...] = (30, 60, 90, 180)) -> str:
    """ATM IV at each horizon per symbol-day with a first spot, bracketed as for 30 days."""
    brackets = ",\n    ".join(
        f"max(dte) FILTER (WHERE dte > 0 AND dte <= {h}) AS lo_{h}, min(dte) FILTER (WHERE dte > {h}) AS hi_{h}"
        for h in horizons)
    joins = "\n".join(
        f"LEFT JOIN atm a{h} ON a{h}.symbol = b.symbol AND a{h}.date = b.date AND a{h}.dte = b.lo_{h}\n"
        f"LEFT JOIN atm z{h} ON z{h}.symbol = b.symbol AND z{h}.date = b.date AND z{h}.dte = b.hi_{h}"
        for h in horizons)
    values = ",\n  ".join(
        f"CAST(CASE WHEN b.live_n > 0 THEN coalesce(a{h}.atm_iv + ({h}.0 - b.lo_{h}) / (b.hi_{h} - b.lo_{h})"
        f" * (z{h}.atm_iv - a{h}.atm_iv), a{h}.atm_iv, z{h}.atm_iv) END AS DOUBLE) AS atm_iv_{h}d"
        for h in horizons)
    return f"""
WITH {_factor_parts(CLEAN_CHAIN_SQL)},
b AS (
  SELECT symbol, date, count(*) FILTER (WHERE dte > 0) AS live_n,
    {brackets}
  FROM rs GROUP BY symbol, date
)
SELECT b.symbol, b.date,
  {values}
FROM b
{joins}
"""


ATM_IV_TERM_STRUCTURE_SQL = term_structure_sql()


def _side_sql(side: str, code: str) -> str:
    return f"""
{side}_pick AS (
  SELECT symbol, date, dte, strike FROM (
    SELECT symbol, date, dte, strike,
           row_number() OVER (PARTITION BY symbol, date, dte ORDER BY abs(strike - s), seq) AS rn
    FROM usable WHERE option_type = '{code}') t
  WHERE rn = 1
),
{side}_atm AS (
  SELECT u.symbol, u.date, u.dte, avg(u.iv) AS atm_iv
  FROM usable u JOIN {side}_pick p
    ON u.symbol = p.symbol AND u.date = p.date AND u.dte = p.dte AND u.strike = p.strike
  WHERE u.option_type = '{code}'
  GROUP BY u.symbol, u.date, u.dte
),
{side}_iv AS (
  SELECT d.symbol, d.date,
    CASE WHEN d.live_n > 0 THEN coalesce(a.atm_iv + (30.0 - d.lo) / (d.hi - d.lo) * (b.atm_iv - a.atm_iv),
                                         a.atm_iv, b.atm_iv) END AS iv
  FROM days d
  LEFT JOIN {side}_atm a ON a.symbol = d.symbol AND a.date = d.date AND a.dte = d.lo
  LEFT JOIN {side}_atm b ON b.symbol = d.symbol AND b.date = d.date AND b.dte = d.hi
)"""


# Call and put ATM IV at 30 days, each side on its own strike, and put minus call.
SIDE_ATM_IV_SQL = f"""
WITH {_factor_parts(CLEAN_CHAIN_SQL)},{_side_sql("call", "C")},{_side_sql("put", "P")}
SELECT c.symbol, c.date, CAST(c.iv AS DOUBLE) AS call_iv_30d, CAST(p.iv AS DOUBLE) AS put_iv_30d,
       CAST(p.iv - c.iv AS DOUBLE) AS iv_spread
FROM call_iv c JOIN put_iv p ON c.symbol = p.symbol AND c.date = p.date
"""
