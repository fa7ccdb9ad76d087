"""Datasets read back from their files, from rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from voltide.plans.dataset import dataset_audit, read_dataset
from voltide.plans.export import export_dataset
from voltide.schemas import FACTORS
from voltide.session import work_dir


def day(n):
    return dt.date(2024, 3, n)


def aligned(spark):
    rows = [("Ab", day(n), float(n), None, 0.5, 1.0, 2.0) for n in (4, 5, 6)] + [("C", day(n), 7.0, 1.0, 1.0, 1.0, 1.0) for n in (5, 6)]
    return spark.createDataFrame(rows, FACTORS)


def test_values_are_placed_by_the_manifests(spark):
    root = work_dir(spark, "dataset")
    export_dataset(aligned(spark), root, "create")
    chosen = spark.createDataFrame([("AB",), ("c",), ("ZZ",)], "symbol string")
    found = read_dataset(spark, root, chosen, ["atm_iv_30d", "pcr_volume"]).orderBy("date").collect()
    assert [tuple(r) for r in found] == [("AB", day(n), float(n), None) for n in (4, 5, 6)]


def test_audit_finds_widened_spans_and_missing_files(spark):
    root = work_dir(spark, "dataset")
    lines = [(1, "calendar", "2024-03-01"), (2, "instruments", "C\t2024-03-01\t2024-03-06"), (3, "instruments", "OLD\t2024-03-01\t2024-03-04")]
    export_dataset(aligned(spark), root, "overlay", spark.createDataFrame(lines, "line_id long, manifest string, line string"))
    found = {(r.symbol, r.expected, r.actual, r.status) for r in dataset_audit(spark, root).collect()}
    assert found == {("AB", 3, 3, "ok"), ("C", 4, 2, "length"), ("OLD", 2, None, "missing")}


def test_a_folder_without_a_dataset_has_no_rows(spark):
    root = work_dir(spark, "dataset")
    assert dataset_audit(spark, root).isEmpty()
    assert read_dataset(spark, root, spark.createDataFrame([("AB",)], "symbol string"), ["pcr_oi"]).isEmpty()
