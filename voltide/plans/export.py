"""Export of aligned factors to the feature-file layout, in create or overlay mode.

Feature files are encoded and written on the executors; the two manifests are written last,
so a reader never sees a manifest that names vectors not yet written.  Symbols whose
directory would be unsafe are left out of every file and reported.  Both modes overwrite the
vectors of exported symbols; overlay merges the manifests with the existing ones.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.operators.features import (
    CALENDAR_PATH,
    EXPORT_MODES,
    INSTRUMENTS_PATH,
    calendar_union,
    export_path_check,
    feature_bins,
    feature_series,
    instrument_merge,
    instrument_spans,
    manifest_file,
    without_flagged,
)
from voltide.session import checkpoint_root, path_exists
from voltide.sources.featurefiles import write_files


@dataclass
class ExportResult:
    files: DataFrame     # (path, content_hex, start_date) of every file written
    flagged: DataFrame   # (symbol, dir, problem) of symbols left out
    vectors: DataFrame   # (path, symbol, factor, start_date) of the feature files


def read_manifest_lines(spark: SparkSession, root: str) -> DataFrame:
    """Existing manifests of a dataset as (line_id, manifest, line), in file order.

    Each manifest is read whole and split, so line order is kept; a missing manifest is
    treated as empty.
    """
    frames = []
    for manifest, rel in (("calendar", CALENDAR_PATH), ("instruments", INSTRUMENTS_PATH)):
        full = os.path.join(root, rel)
        if not path_exists(spark, full):
            continue
        text = spark.read.option("wholetext", True).text(full)
        lines = text.select(F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n"))
                            .alias("line_id", "line"))
        frames.append(lines.select(F.col("line_id").cast("long"), F.lit(manifest).alias("manifest"),
                                   "line"))
    if not frames:
        return spark.createDataFrame([], "line_id bigint, manifest string, line string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def export_files(aligned: DataFrame, mode: str = "overlay",
                 existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The files an export would write: (features, manifests, flagged), without writing.

    ``features`` has (path, symbol, factor, content, content_hex, start_date) and
    ``manifests`` has (path, content, content_hex, start_date).
    """
    if mode not in EXPORT_MODES:
        raise ValueError(f"export mode must be one of {EXPORT_MODES}, not {mode!r}")
    flagged = export_path_check(aligned)
    safe = without_flagged(aligned, flagged)
    features = feature_bins(feature_series(safe)).select(
        "path", "symbol", "factor", "content", "content_hex", "start_date")
    old = existing if mode == "overlay" else None
    calendar = manifest_file(calendar_union(safe, old), CALENDAR_PATH)
    instruments = manifest_file(instrument_merge(instrument_spans(safe), old), INSTRUMENTS_PATH)
    manifests = calendar.unionByName(instruments).select(
        "path", "content", F.lower(F.hex("content")).alias("content_hex"),
        F.lit(None).cast("date").alias("start_date"))
    return features, manifests, flagged


def export_dataset(aligned: DataFrame, root: str, mode: str = "overlay",
                   existing: DataFrame | None = None) -> ExportResult:
    """Write feature files, then manifests, under ``root``; return what was written.

    ``existing`` holds the dataset's current manifest lines for overlay; when omitted they
    are read from ``root``.  The encoded files are checkpointed once, so the write and the
    returned table come from the same computation.  Flagged symbols are also written as a table
    beside the dataset, at ``root`` plus ``-flagged``.  Without aligned rows nothing is written.
    """
    spark = aligned.sparkSession
    if mode not in EXPORT_MODES:
        raise ValueError(f"export mode must be one of {EXPORT_MODES}, not {mode!r}")
    if mode == "overlay" and existing is None:
        existing = read_manifest_lines(spark, root)
    checkpoint_root(spark)
    # The aligned rows feed the path check, the vectors and both manifests: compute them once.
    aligned = aligned.checkpoint(eager=True)
    features, manifests, flagged = export_files(aligned, mode, existing)
    if aligned.isEmpty():
        files = manifests.select("path", "content_hex", "start_date").limit(0)
        return ExportResult(files=files, flagged=flagged, vectors=features.select("path", "symbol", "factor", "start_date"))
    flagged.write.mode("overwrite").parquet(f"{root.rstrip('/')}-flagged")
    features = features.checkpoint(eager=True)
    manifests = manifests.checkpoint(eager=True)
    write_files(features, root)
    write_files(manifests, root)
    files = features.select(*manifests.columns).unionByName(manifests) \
        .select("path", "content_hex", "start_date")
    vectors = features.select("path", "symbol", "factor", "start_date")
    return ExportResult(files=files, flagged=flagged, vectors=vectors)
