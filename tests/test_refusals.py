"""Input that jobs refuse, and odd input that they survive."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.errors import PySparkException

from voltide.operators import ingest, sessions
from voltide.operators.impliedvol import black_scholes, solve_vol
from voltide.plans.export import export_dataset
from voltide.schemas import FACTORS
from voltide.session import path_exists, work_dir
from voltide.sources import tables


def test_vendor_rows_without_a_required_column(spark):
    folder = work_dir(spark, "refused")
    spark.createDataFrame([(1, 0, "2030-01-18", "5")], "fetch_id long, row_pos int, expiration string, strike string") \
        .write.parquet(f"{folder}/vendor_chain_rows.parquet")
    with pytest.raises(ValueError, match="optionType"):
        tables.vendor_chain_rows(spark, folder)


def test_quotes_must_be_objects_with_numbers(spark):
    # Made-up payloads.
    quotes = {'{"X":{"regularMarketPrice":7.5}}': 7.5, '{"X":"{\\"regularMarketPrice\\":5}"}': None,
              '{"X":{"regularMarketPrice":"Infinity"}}': None, '{"X":{"regularMarketPrice":"5"}}': None, "no json": None}
    df = spark.createDataFrame([(i, "X", q) for i, q in enumerate(quotes)], "fetch_id long, symbol string, quote_json string")
    assert [r.spot_price for r in ingest.quote_spots(df).orderBy("fetch_id").collect()] == list(quotes.values())


def test_volatility_of_any_size_is_found():
    one = np.ones(1)
    for vol in (0.002, 0.3, 6.0, 40.0):
        price = black_scholes(np.array([True]), 100 * one, 100 * one, one * 3 / 365, 0.0, vol * one)
        assert solve_vol(np.array([True]), 100 * one, 100 * one, one * 3 / 365, price)[0] == pytest.approx(vol, rel=0.02)
    assert np.isnan(solve_vol(np.array([True]), 100 * one, 100 * one, one, 101 * one)[0])


def test_dates_outside_the_calendar(spark):
    closures = spark.createDataFrame([(dt.date(2024, 7, 4), "holiday")], "closure_date date, reason string")
    with pytest.raises(PySparkException, match="outside"):
        sessions.trading_sessions(closures, "2023-12-31", "2024-01-05").collect()
    chain = spark.createDataFrame([("A", dt.date(2025, 1, 2))], "symbol string, snapshot_date date")
    with pytest.raises(PySparkException, match="outside"):
        sessions.snapshot_coverage(chain, closures).collect()


def test_export_of_nothing_writes_nothing_and_a_first_overlay_works(spark):
    root = work_dir(spark, "exported")
    none = spark.createDataFrame([], FACTORS)
    assert export_dataset(none, root, "create").files.count() == 0 and not path_exists(spark, root)
    rows = [("AB", dt.date(2024, 1, 2), .5, None, 1.0, 2.0, 3.0), ("A/B", dt.date(2024, 1, 2), .5, .5, 1.0, 2.0, 3.0)]
    result = export_dataset(spark.createDataFrame(rows, "symbol string, date date, atm_iv_30d double, pcr_volume double, pcr_oi double, total_oi double, total_volume double")
                            .select(*FACTORS.fieldNames()), root, "overlay")
    files = {r.path: r.content_hex for r in result.files.collect()}
    # 0.5, missing and 3 as little-endian float32.
    assert files["features/ab/atm_iv_30d.day.bin"] == "0000003f"
    assert files["features/ab/pcr_volume.day.bin"] == "0000c07f" and files["features/ab/total_volume.day.bin"] == "00004040"
    assert path_exists(spark, f"{root}/features/ab/pcr_oi.day.bin") and not path_exists(spark, f"{root}/features/a")
    assert [r.symbol for r in spark.read.parquet(f"{root}-flagged").collect()] == ["A/B"]
