"""Properties that hold whatever the data: partitioning, idempotence, bounds, plan shape."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, data_root
from voltide.functions import ordering
from voltide.operators import chain, factors, reports
from voltide.operators.sessions import calendar_align, trading_sessions
from voltide.plans import export, jobs, store
from voltide.schemas import RAW_CHAIN, RAW_COLUMNS
from voltide.session import work_dir
from voltide.sources import tables


def folder(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {path}")
    return path


def test_factors_do_not_depend_on_input_partitioning(spark):
    raw = tables.chain_snapshots(spark, folder("odd"))
    one = factors.derive_factors(raw.repartition(1)).toPandas()
    many = factors.derive_factors(raw.repartition(13, "ingest_seq")).toPandas()
    assert_same_rows(many, one, list(one.columns))


def test_keep_last_is_idempotent(spark):
    raw = tables.chain_snapshots(spark, folder("odd"))
    once = chain.chain_upsert(raw)
    twice = chain.chain_upsert(once).toPandas()
    once = once.toPandas()
    assert_same_rows(twice, once, list(once.columns))


def test_keep_last_deals_rows_out_once_before_it_sorts(spark):
    raw = tables.chain_snapshots(spark, folder("sf0.01"))
    plan = chain.chain_upsert(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan[plan.index("Exchange"):]


def test_keep_last_deals_a_long_history_to_more_tasks(spark, monkeypatch):
    # Made up: 100 contracts of two symbols, each with four versions.
    made = {"snapshot_date": "date_add(date'2024-03-04', cast(id div 400 as int))", "expiry": "date_add(date'2024-04-19', cast(id div 400 as int))", "symbol": "concat('S', id % 2)", "contract_symbol": "concat('C', id % 100)", "ingest_seq": "id"}
    raw = spark.range(400).selectExpr(*[f"cast({made.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in RAW_CHAIN.fields])
    usual = chain.chain_upsert(raw).toPandas()
    assert len(usual) == 100 and usual.ingest_seq.min() == 300
    monkeypatch.setattr(ordering, "TASK_ROWS", 10)
    for in_order in (False, True):
        many = chain.latest_versions(raw, RAW_COLUMNS, in_order)
        assert many.rdd.getNumPartitions() >= 40
        assert_same_rows(many.toPandas(), usual, RAW_COLUMNS)


def test_duplicate_report_deals_rows_out_before_it_counts(spark):
    raw = tables.chain_snapshots(spark, folder("sf0.01"))
    plan = reports.duplicate_report(raw)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.rindex("Exchange"):]
    assert plan.count("Exchange") == 2
    assert "Sort" not in below and "Aggregate" not in below


def test_duplicate_report_counts_copies_and_versions(spark):
    day, expiry = dt.date(2024, 3, 4), dt.date(2024, 4, 19)
    # Made up: contract A with a copy and two older versions, an id-less contract with one, and a lone one.
    made = [("A", 100.0, 1), ("A", 100.0, 2), ("A", 100.0, 2), ("A", 100.0, 7), ("", 90.0, 3), ("", 90.0, 4), (None, 95.0, 5)]
    raw = spark.createDataFrame([(day, "XYZ", expiry, strike, "C", contract, seq) for contract, strike, seq in made],
                                "snapshot_date date, symbol string, expiry date, strike double, option_type string, contract_symbol string, ingest_seq long")
    raw = raw.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_CHAIN.fields if f.name not in raw.columns])
    assert [tuple(r) for r in reports.duplicate_report(raw).collect()] == [("XYZ", day, 7, 3, 1, 3)]


def test_stored_history_takes_one_exchange(spark):
    raw = tables.chain_snapshots(spark, folder("odd"))
    path = work_dir(spark, "history")
    plan = chain.latest_versions(raw, RAW_COLUMNS, in_order=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1
    store.write_chain_history(raw, path)
    found = store.read_chain_history(spark, path).toPandas()
    assert_same_rows(found, chain.chain_upsert(raw).toPandas(), RAW_COLUMNS)


def test_interpolated_iv_lies_between_its_bracket_ends(spark):
    f = folder("sf0.01")
    clean = jobs.clean_chain(spark, f, factors.FACTOR_INPUT_COLUMNS)
    iv = factors.single_factor(clean, "atm_iv_30d")
    brackets = factors.tenor_bracket(clean)
    atm = factors.atm_iv_by_expiry(clean).select("symbol", "date", "dte", "atm_iv")
    lo = atm.select("symbol", "date", F.col("dte").alias("lo"), F.col("atm_iv").alias("iv_lo"))
    hi = atm.select("symbol", "date", F.col("dte").alias("hi"), F.col("atm_iv").alias("iv_hi"))
    both = (iv.join(brackets, ["symbol", "date"]).join(lo, ["symbol", "date", "lo"], "left")
            .join(hi, ["symbol", "date", "hi"], "left")
            .filter(F.col("iv_lo").isNotNull() & F.col("iv_hi").isNotNull()))
    assert both.count() > 0
    outside = both.filter((F.col("atm_iv_30d") < F.least("iv_lo", "iv_hi") - 1e-12)
                          | (F.col("atm_iv_30d") > F.greatest("iv_lo", "iv_hi") + 1e-12))
    assert outside.count() == 0


def test_derivation_plan_stays_in_the_jvm_and_prunes_the_scan(spark):
    raw = tables.chain_snapshots(spark, folder("sf0.01"))
    plan = factors.derive_factors(raw)._jdf.queryExecution().executedPlan().toString()
    for slow in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert slow not in plan
    read_schema = plan[plan.index("ReadSchema"):]
    for unused in ("bid:", "ask:", "last:", "in_the_money", "snapshot_ts"):
        assert unused not in read_schema.split("\n")[0]
    assert "Join" not in plan
    assert plan.count("Exchange") == 1


def test_implied_volatility_deals_rows_out_once(spark):
    plan = jobs.implied_vol_solve(spark, folder("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_overlay_export_twice_writes_the_same_files(spark):
    f = folder("odd")
    aligned = jobs.normalized(spark, f)
    root = work_dir(spark, "overlay-twice")
    first = export.export_dataset(aligned, root, "overlay", tables.manifest_lines(spark, f)).files.toPandas()
    again = export.export_dataset(aligned, root, "overlay").files.toPandas()
    assert_same_rows(again, first, ["path", "content_hex", "start_date"])


def test_alignment_matches_a_brute_force_grid(spark):
    # Made-up factor rows: spans starting or ending on weekends and closures, one-day spans,
    # gaps of every length, and NULL factors.
    closures = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "New Year"), (dt.date(2024, 1, 15), "holiday"),
         (dt.date(2024, 2, 19), "holiday"), (dt.date(2024, 12, 25), "Christmas")],
        "closure_date date, reason string")
    closed = {dt.date(2024, 1, 1), dt.date(2024, 1, 15), dt.date(2024, 2, 19), dt.date(2024, 12, 25)}
    rng = random.Random(11)
    rows = []
    for k in range(12):
        start = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(0, 60))
        days = sorted({start + dt.timedelta(days=rng.randrange(0, 40)) for _ in range(rng.randrange(1, 12))} | {start})
        for d in days:
            value = None if rng.random() < 0.2 else rng.random()
            rows.append((f"S{k}", d, value, value, value, value, value))
    factors = spark.createDataFrame(
        rows, "symbol string, date date, atm_iv_30d double, pcr_volume double, pcr_oi double, "
              "total_oi double, total_volume double")
    got = calendar_align(factors, trading_sessions(closures, "2024-01-01", "2024-12-31")).toPandas()

    expected = []
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r[0], {})[r[1]] = r
    for sym, dated in by_symbol.items():
        d, last = min(dated), max(dated)
        while d <= last:
            if d.weekday() < 5 and d not in closed:
                expected.append(dated.get(d, (sym, d, None, None, None, None, None)))
            d += dt.timedelta(days=1)
    want = pd.DataFrame(expected, columns=list(got.columns))
    assert_same_rows(got, want, list(got.columns))


def test_daily_run_finishes_what_a_stopped_run_left(spark, monkeypatch):
    from voltide.plans import pipeline

    f = folder("sf0.001")
    universe, attempts, rows = (g(spark, f) for g in (tables.universe_lines, tables.fetch_attempts, tables.vendor_chain_rows))
    closures = tables.exchange_closures(spark, f)
    half = attempts.agg(F.percentile_approx("fetch_id", 0.5)).first()[0]
    parts = [(attempts.filter(c), rows.filter(c)) for c in (F.col("fetch_id") <= half, F.col("fetch_id") > half)]

    def run(work, part):
        return pipeline.daily_run(spark, universe, *part, closures, work).aligned

    works = [work_dir(spark, "daily") for _ in range(3)]
    for work in works:
        pipeline.store_history(tables.chain_snapshots(spark, f), f"{work}/raw")
    run(works[0], parts[0])
    expected = sorted(map(str, run(works[0], parts[1]).collect()))

    def stopped(*args):
        raise KeyboardInterrupt

    # Stopped between the two tables of the first run, and after the merge of the second.
    with monkeypatch.context() as m:
        m.setattr(pipeline, "write_aligned_table", stopped)
        with pytest.raises(KeyboardInterrupt):
            run(works[1], parts[0])
    assert sorted(map(str, run(works[1], parts[1]).collect())) == expected
    run(works[2], parts[0])
    with monkeypatch.context() as m:
        m.setattr(pipeline, "refresh_factor_days", stopped)
        with pytest.raises(KeyboardInterrupt):
            run(works[2], parts[1])
    empty = tuple(t.limit(0) for t in parts[1])
    assert sorted(map(str, run(works[2], empty).collect())) == expected
