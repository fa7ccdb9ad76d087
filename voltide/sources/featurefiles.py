"""Write (path, content) rows as individual files under a root.

Spark's ``binaryFile`` source can only read, so tasks write the feature files and manifests themselves: each
file under a temporary name that is then renamed into place, so a retried task rewrites the same
bytes and a reader never sees a half-written file.  The root is qualified once through Spark's
filesystem, so feature files go where Spark's own tables go, and must be one that Arrow opens too.
Relative paths that would leave the root are refused.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltide.session import make_folder

# Tasks receive this module's functions by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def safe_target(root: str, rel_path: str) -> str:
    """Absolute target of a relative path, refusing anything that leaves the root."""
    if not rel_path or rel_path.startswith("/") or "\\" in rel_path:
        raise ValueError(f"unsafe file path: {rel_path!r}")
    parts = rel_path.split("/")
    if any(p in ("", ".", "..") for p in parts):
        raise ValueError(f"unsafe file path: {rel_path!r}")
    return os.path.join(root, *parts)


def _filesystem(root: str):
    """(filesystem, base path) of a root given as a URI."""
    from pyarrow import fs as pafs

    return pafs.FileSystem.from_uri(root)


def write_file_atomically(root: str, rel_path: str, content: bytes) -> None:
    """Write one file under a temporary name, then move it into place.

    A retried task rewrites the same bytes and a reader never sees a half-written file.
    The move is a rename where the store has one.
    """
    filesystem, base = _filesystem(root)
    target = safe_target(base, rel_path)
    tmp = f"{target}.tmp-{uuid.uuid4().hex}"
    filesystem.create_dir(os.path.dirname(target), recursive=True)
    with filesystem.open_output_stream(tmp) as out:
        out.write(content)
    filesystem.move(tmp, target)


def _written(root: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(c.to_pylist() for c in batch.columns)):
                write_file_atomically(root, path, bytes(content))
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["files"])
    return write


def write_files(files: DataFrame, root: str) -> int:
    """Write every (path, content) row as a file under ``root``, from the executors; returns their number.

    The root is there afterwards, also when there is nothing to write.
    """
    root = make_folder(files.sparkSession, root)
    return files.select("path", "content").mapInArrow(_written(root), "files long").agg(F.sum("files")).first()[0] or 0
