"""Folders of per-symbol CSV files from an earlier collector, read into the library's tables.

All files here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltide.operators.factors import derive_factors
from voltide.operators.sessions import factor_dedup
from voltide.plans.pipeline import import_folder
from voltide.sources.legacy import read_factor_files, read_raw_files

RAW_HEADER = ("snapshot_date,snapshot_ts,symbol,spot_price,expiry,strike,option_type,bid,ask,last,"
              "volume,open_interest,implied_volatility,in_the_money,contract_symbol\n")


def test_raw_files_number_rows_in_file_order_and_type_by_name(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    day = "2025-06-10,2025-06-10T19:30:00,QZ,48.5,2025-07-07,50.0"
    (folder / "QZ.csv").write_text(
        RAW_HEADER
        + f"{day},C,2,2.2,2.1,640,90,0.41,False,Q1\n"
        + f"{day},P,3,3.3,3.2,320,75,0.43,True,Q2\n"
        + "2025-06-10,2025-06-10T20:15:00,QZ,,2025-07-07,50.0,C,2,2.2,2.1,1280,n/a,0.41,,Q1\n")
    (folder / "EMPTY.csv").write_text("")
    (folder / "notes.txt").write_text("not a chain file\n")
    raw = read_raw_files(spark, str(folder))
    rows = sorted(raw.collect(), key=lambda r: r.ingest_seq)
    assert [r.ingest_seq for r in rows] == [1, 2, 3]
    assert rows[0].snapshot_ts == dt.datetime(2025, 6, 10, 19, 30) and rows[2].spot_price is None
    assert rows[2].open_interest is None and rows[2].in_the_money is None and rows[1].in_the_money is True
    # The third row is a later version of Q1, so its 1280 counts: 320 / 1280.
    factor = derive_factors(raw).collect()[0]
    assert factor.total_volume == 1600.0 and factor.pcr_volume == 0.25


def test_each_factor_file_is_read_by_its_own_header(spark, tmp_path):
    folder = tmp_path / "derived"
    folder.mkdir()
    (folder / "KX_B.csv").write_text(
        "total_volume,date,symbol,pcr_oi,atm_iv_30d\n"
        "640,2025-03-04,KX.B,0.5,0.61\n"
        "720,2025-03-05T00:00:00-05:00,KX.B,0.4,0.66\n"
        "800,2025-03-05,KX.B,0.3,0.64\n")
    (folder / "LM.csv").write_text("symbol,date,atm_iv_30d,total_volume\nLM,2025-03-04,0.12,77\n")
    (folder / "NONE.csv").write_text("")
    rows = read_factor_files(spark, str(folder))
    assert rows.count() == 4
    found = {(r.symbol, r.date.day): (r.atm_iv_30d, r.total_volume, r.pcr_oi) for r in factor_dedup(rows).collect()}
    # The later row of a date corrects it; a column that a file lacks is NULL.
    assert found == {("KX.B", 4): (0.61, 640.0, 0.5), ("KX.B", 5): (0.64, 800.0, 0.3), ("LM", 4): (0.12, 77.0, None)}


def test_stage_files_round_trip_odd_symbols_and_skip_empty_files(spark, tmp_path):
    # Made-up rows: class-share tickers that a lossy file name would merge, a numeric ticker,
    # the ticker NA, an empty contract id, and missing values.
    import glob
    import os

    from voltide.schemas import RAW_CHAIN
    from voltide.sources.stage import read_stage_csv, write_stage_csv

    day, ts = dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 21, 5, 3, 250000)
    rows = []
    for i, symbol in enumerate(["ABC.A", "ABC/A", "ABC_A", "0700", "NA"]):
        rows.append((day, ts, symbol, 10.0 + i, dt.date(2024, 4, 19), 12.5, "C", None, 1.0, None,
                     3.0, None, 0.25, i % 2 == 0, "" if i == 3 else f"K{i}", i + 1))
        rows.append((day, ts, symbol, None, None, None, "P", 0.5, 0.6, 0.55, None, 7.0, None,
                     False, None, i + 100))
    chain = spark.createDataFrame(rows, RAW_CHAIN)
    path = str(tmp_path / "stage")
    write_stage_csv(chain, path)
    folders = glob.glob(os.path.join(path, "file_symbol=*"))
    assert len(folders) == 5
    assert all(len(glob.glob(os.path.join(f, "*.csv"))) == 1 for f in folders)
    open(os.path.join(folders[0], "part-empty.csv"), "w").close()
    # One more file has its columns in another order.
    turned = chain.limit(1).withColumn("ingest_seq", F.lit(999).cast("long"))
    write_stage_csv(turned, str(tmp_path / "other"))
    source = glob.glob(str(tmp_path / "other" / "*" / "*.csv"))[0]
    with open(source) as file, open(os.path.join(folders[0], "part-turned.csv"), "w") as out:
        out.writelines(",".join(line.rstrip("\n").split(",")[::-1]) + "\n" for line in file)
    chain = chain.union(turned)
    back = read_stage_csv(spark, path)
    def key(r):
        return r.ingest_seq
    assert sorted(back.collect(), key=key) == sorted(chain.collect(), key=key)


def test_large_stage_files_are_read_by_several_tasks(spark, tmp_path):
    from voltide.schemas import RAW_CHAIN
    from voltide.sources.stage import read_stage_csv, write_stage_csv

    # Made up: one symbol with many rows and odd ids, and two whose ids have line breaks.
    ids = {"BIG": ["plain", 'quo"te', "back\\slash", "a,b", "", None], "BREAK": ["two\nlines", 'a "b\nc" d', "plain"], "RETURN": ["two\rlines", "plain"]}
    day, ts = dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 21, 5, 3)
    rows = [(day, ts, symbol, 10.0, day, float(i), "C", None, 1.0, None, 3.0, None, 0.25, True, found[i % len(found)], i)
            for symbol, found in ids.items() for i in range(2000 if symbol == "BIG" else 20)]
    write_stage_csv(spark.createDataFrame(rows, RAW_CHAIN), str(tmp_path / "stage"))
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "20000")
    try:
        back = read_stage_csv(spark, str(tmp_path / "stage"))
        tasks = back.filter("symbol = 'BIG'").select(F.spark_partition_id()).distinct().count()
        found = back.collect()
    finally:
        spark.conf.set(name, before)
    assert tasks > 5
    assert sorted(map(str, found)) == sorted(map(str, spark.createDataFrame(rows, RAW_CHAIN).collect()))


def test_import_reads_every_readable_file_and_numbers_all_rows(spark, tmp_path):
    folder = tmp_path / "chains"
    folder.mkdir()
    # Made-up files: an index ticker, two shares in one file, a broken file and one with too many fields.
    (folder / "_VX.csv").write_text("strike,symbol,snapshot_date,option_type,contract_symbol\n15,_VX,2025-06-10 00:00:00,C,v1\n17.5,_VX,2025-06-11,C,v1\n")
    (folder / "K_A b^.csv").write_text("symbol,snapshot_date,strike,option_type,contract_symbol,volume\n"
                                       "K.A,2025-06-10,5,P,k1,NaN\nK/A,2025-06-10,6,P,k1,3\nK.A,2025-06-10,7,P,k1,4\n")
    (folder / "BAD.csv").write_bytes(b"symbol,strike\nBAD,1\n\xff\xfe,2\n")
    (folder / "WIDE.csv").write_text("symbol,strike\nWIDE,1\nWIDE,1,2\n")
    (folder / "HEAD.csv").write_text("symbol,strike\n")
    with pytest.warns(UserWarning) as warned:
        history = import_folder(spark, str(folder), str(tmp_path / "raw"))
    assert sorted(str(w.message).split(".csv")[0][-4:] for w in warned if "skipped" in str(w.message)) == ["/BAD", "WIDE"]
    rows = sorted((r.symbol, r.snapshot_date.day, r.strike, r.volume, r.ingest_seq) for r in history.collect())
    assert rows == [("K.A", 10, 7.0, 4.0, 3), ("K/A", 10, 6.0, 3.0, 2), ("_VX", 10, 15.0, None, 4), ("_VX", 11, 17.5, None, 5)]


def test_import_of_an_empty_folder_warns_and_writes_nothing(spark, tmp_path):
    (tmp_path / "none").mkdir()
    with pytest.warns(UserWarning, match="no CSV files"):
        assert import_folder(spark, str(tmp_path / "none"), str(tmp_path / "raw")).count() == 0
    assert not (tmp_path / "raw").exists()
