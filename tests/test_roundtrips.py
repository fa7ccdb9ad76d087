"""Queries without a check SQL statement: round trips, brute force and stated accuracy."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, data_root
from voltide.operators import reports
from voltide.operators.factors import derive_factors
from voltide.operators.impliedvol import black_scholes, implied_vol_solve
from voltide.plans import export, jobs, pipeline
from voltide.plans.store import read_factor_table
from voltide.schemas import RAW_CHAIN
from voltide.session import work_dir
from voltide.sources import tables


def folder(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {path}")
    return path


def test_implied_vol_recovers_the_volatility_that_priced_the_mid(spark):
    # Made-up contracts: mids priced by Black-Scholes at known volatilities, plus rows with no
    # solution (below intrinsic value, ask under bid, expired) that must give NULL.
    rng = np.random.default_rng(7)
    day = dt.date(2024, 3, 1)
    rows, truth = [], {}
    for i in range(200):
        kind = "C" if i % 2 else "P"
        strike = float(rng.choice([80.0, 90.0, 100.0, 110.0, 125.0]))
        dte = int(rng.integers(5, 400))
        vol = float(rng.uniform(0.08, 1.5))
        price = float(black_scholes(np.array([kind == "C"]), np.array([100.0]), np.array([strike]),
                                    np.array([dte / 365.0]), 0.0, np.array([vol]))[0])
        intrinsic = max(100.0 - strike, 0.0) if kind == "C" else max(strike - 100.0, 0.0)
        if price - intrinsic < 1e-2:
            continue  # almost no time value: the price says nothing about the volatility
        cid = f"C{i}"
        truth[cid] = vol
        rows.append((day, dt.datetime(2024, 3, 1, 21), "SOLV", 100.0, day + dt.timedelta(days=dte), strike,
                     kind, price, price, price, 1.0, 1.0, vol, False, cid, i + 1))
    odd = [("BELOW", "C", 0.5, 0.5, 40, 60.0),      # call worth at least 40, quoted at 0.5
           ("CROSSED", "P", 3.0, 2.0, 40, 100.0),   # ask below bid: not a usable mid
           ("EXPIRED", "C", 5.0, 5.0, 0, 100.0)]
    for j, (cid, kind, bid, ask, dte, strike) in enumerate(odd):
        rows.append((day, dt.datetime(2024, 3, 1, 21), "SOLV", 100.0, day + dt.timedelta(days=dte), strike,
                     kind, bid, ask, bid, 1.0, 1.0, 0.3, False, cid, 1000 + j))
    out = implied_vol_solve(spark.createDataFrame(rows, RAW_CHAIN)).toPandas().set_index("contract_symbol")
    for cid, vol in truth.items():
        assert abs(out.loc[cid, "solved_iv"] - vol) < 1e-6, cid
    assert pd.isna(out.loc["BELOW", "solved_iv"])
    assert "CROSSED" not in out.index and "EXPIRED" not in out.index


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_distinct_contracts_within_five_percent(spark, folder_name):
    f = folder(folder_name)
    chain = tables.chain_snapshots(spark, f)
    approx = reports.approx_distinct_contracts(chain).toPandas().set_index("symbol")["contracts"]
    exact = (chain.filter(F.coalesce(F.col("contract_symbol"), F.lit("")) != "")
             .groupBy("symbol").agg(F.countDistinct("contract_symbol").alias("n"))
             .toPandas().set_index("symbol")["n"])
    assert set(approx.index) == set(exact.index)
    for sym, n in exact.items():
        assert abs(approx[sym] - n) <= np.ceil(0.05 * n), sym


def test_create_export_files_on_disk_equal_the_encoded_rows(spark, tmp_path):
    f = folder("odd")
    aligned = jobs.normalized(spark, f)
    root = str(tmp_path / "dataset")
    result = export.export_dataset(aligned, root, "create")
    listed = result.files.toPandas()
    for row in listed.itertuples():
        with open(os.path.join(root, row.path), "rb") as fh:
            assert fh.read().hex() == row.content_hex, row.path
    assert {"calendars/day.txt", "instruments/all.txt"} <= set(listed.path)
    flagged = {s.lower() for s in result.flagged.toPandas().symbol}
    written = {p.split("/")[1] for p in listed.path if p.startswith("features/")}
    assert not (flagged & written)
    calendar = open(os.path.join(root, "calendars/day.txt")).read()
    assert calendar.endswith("\n") and calendar.split("\n")[:-1] == sorted(set(calendar.split("\n")[:-1]))


def test_export_refuses_an_unknown_mode_and_writes_nothing(spark, tmp_path):
    f = folder("odd")
    root = str(tmp_path)
    with pytest.raises(ValueError):
        export.export_dataset(jobs.normalized(spark, f), root, "append")
    assert os.listdir(root) == []


def test_backfill_replaces_only_its_dates_and_is_repeatable(spark):
    f = folder("odd")
    history = tables.chain_snapshots(spark, f)
    path = work_dir(spark, "backfill-test") + "/factors"
    pipeline.derive_and_store(history, path)
    full = read_factor_table(spark, path).toPandas()
    start, end = dt.date(2024, 6, 3), dt.date(2024, 6, 28)
    # Damage the range first, so the backfill has something to repair: keep other dates as is.
    from voltide.plans.store import write_factor_table
    outside = derive_factors(history).filter((F.col("date") < start) | (F.col("date") > end))
    write_factor_table(outside, path)
    for _ in range(2):
        pipeline.factor_backfill(history, path, start, end)
        assert_same_rows(read_factor_table(spark, path).toPandas(), full, list(full.columns))


def test_two_daily_runs_equal_one_run_over_all_fetches(spark):
    f = folder("odd")
    attempts = tables.fetch_attempts(spark, f)
    rows = tables.vendor_chain_rows(spark, f)
    universe = tables.universe_lines(spark, f)
    closures = tables.exchange_closures(spark, f)
    cut = attempts.agg(F.percentile_approx("run_id", 0.5)).first()[0]

    once = work_dir(spark, "daily-once")
    pipeline.store_history(tables.chain_snapshots(spark, f), f"{once}/raw")
    expected = pipeline.daily_run(spark, universe, attempts, rows, closures, once).aligned.toPandas()

    twice = work_dir(spark, "daily-twice")
    pipeline.store_history(tables.chain_snapshots(spark, f), f"{twice}/raw")
    pipeline.daily_run(spark, universe, attempts.filter(F.col("run_id") <= cut), rows, closures, twice)
    second = pipeline.daily_run(spark, universe, attempts.filter(F.col("run_id") > cut), rows, closures, twice)
    assert_same_rows(second.aligned.toPandas(), expected, list(expected.columns))
    full = derive_factors(read_chain_history_of(spark, f"{twice}/raw")).toPandas()
    stored = read_factor_table(spark, f"{twice}/derived").toPandas()
    assert_same_rows(stored, full, list(full.columns))


def read_chain_history_of(spark, path):
    from voltide.plans.store import read_chain_history
    return read_chain_history(spark, path)


def test_file_writer_accepts_a_filesystem_uri(spark, tmp_path):
    from voltide.sources.featurefiles import write_files

    files = spark.createDataFrame([("features/abc/x.day.bin", bytes.fromhex("0000c07f")),
                                   ("calendars/day.txt", b"2024-01-02\n")], "path string, content binary")
    write_files(files, f"file://{tmp_path}/ds")
    assert (tmp_path / "ds/features/abc/x.day.bin").read_bytes().hex() == "0000c07f"
    assert (tmp_path / "ds/calendars/day.txt").read_text() == "2024-01-02\n"
    unsafe = spark.createDataFrame([("../escape.bin", b"x")], "path string, content binary")
    with pytest.raises(Exception):
        write_files(unsafe, str(tmp_path / "ds"))
    assert not (tmp_path / "escape.bin").exists()


def test_exports_from_several_threads_and_of_nothing(spark):
    from concurrent.futures import ThreadPoolExecutor

    from voltide.session import work_dir
    from voltide.sources.featurefiles import write_files

    files = spark.createDataFrame([(f"features/a/{i}.bin", bytes([i])) for i in range(5)], "path string, content binary")
    roots = [work_dir(spark, "threads") for _ in range(3)]
    with ThreadPoolExecutor(3) as pool:
        assert list(pool.map(lambda root: write_files(files, root), roots)) == [5, 5, 5]
    empty = work_dir(spark, "nothing")
    assert write_files(files.limit(0), empty) == 0
    for root, n in [*((r, 5) for r in roots), (empty, 0)]:
        assert spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).count() == n
