"""Token ids in Arrow stream files of equal-length sequences, with masks.

Each file is an Arrow IPC stream.  A row is one sequence: ``ids`` and ``mask`` are fixed-size lists,
so a memory-mapped file gives any sequence as a view without copying.  The mask is false where the
file's last sequence is filled up.  ``ends`` has the places after the documents' last ids, and
``keys`` the keys of the documents that end in the sequence.  Documents follow one another in key
order, across sequences but never across files.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltide.llm.text import text_bytes
from voltide.session import stored, work_dir

LENGTH = 2048
#: Sequences in a record batch.
BATCH = 256


class WordCache:
    """Ids of texts, with each word between white space encoded once.

    This fits tokenizers that drop white space and encode letters apart from the punctuation that
    follows them, as word-level BPE with word ends does.  It holds ``most`` words and then begins anew.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.most = most
        self.known: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {"": b""}

    def _piece(self, piece: str) -> bytes:
        if (ids := self.pieces.get(piece)) is None:
            found = [t.id for t in self.tokenizer.model.tokenize(piece)] if piece.isascii() and piece.isalpha() \
                else self.tokenizer.encode(piece, add_special_tokens=False).ids
            ids = self.pieces[piece] = np.array(found, self.kind).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        core = word.rstrip(".,")
        if core.isalpha():
            return self._piece(core.lower() if core.isascii() else core) + self._piece(word[len(core):])
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.kind).tobytes()

    def encode(self, text: str) -> bytes:
        found = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, found))
        except KeyError:
            if len(self.known) > self.most:
                self.known, self.pieces = {"": b""}, {"": b""}
            for word in found:
                if word not in self.known:
                    self.known[word] = self._word(word)
            return b"".join(map(self.known.__getitem__, found))


_CACHES: dict[str, WordCache] = {}


def _cache(path: str) -> WordCache:
    """One cache for all tasks of a Python worker."""
    if path not in _CACHES:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _CACHES[path] = WordCache(path)
    return _CACHES[path]


class SequenceWriter:
    """Writes documents' ids to one file."""

    def __init__(self, sink, kind: np.dtype, key_type: pa.DataType, length: int = LENGTH):
        self.kind, self.length = kind, length
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length)),
                                 ("ends", pa.list_(pa.int32())), ("keys", pa.list_(key_type))])
        self.out = pa.ipc.new_stream(sink, self.schema)
        self.parts: list[bytes] = []
        self.waiting = 0  # ids in parts
        self.ends: list[tuple[int, object]] = []  # ids in parts up to each document's end, and its key
        self.documents = self.tokens = 0

    def add(self, key, ids: bytes) -> None:
        self.parts.append(ids)
        n = len(ids) // self.kind.itemsize
        self.waiting += n
        self.ends.append((self.waiting, key))
        self.documents += 1
        self.tokens += n
        if self.waiting >= self.length * BATCH:
            self._write(self.waiting // self.length)

    def _write(self, rows: int) -> None:
        ids = np.frombuffer(b"".join(self.parts), self.kind)
        size = rows * self.length
        real = min(size, len(ids))
        filled = np.concatenate([ids[:real], np.zeros(size - real, self.kind)])
        done = [e for e in self.ends if e[0] <= size]
        row = [(end - 1) // self.length for end, _ in done]
        offsets = pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32())
        places = pa.array([end - r * self.length for (end, _), r in zip(done, row)], pa.int32())
        keys = pa.array([k for _, k in done], self.schema.field("keys").type.value_type)
        table = pa.Table.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(filled), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < real), self.length),
            pa.ListArray.from_arrays(offsets, places), pa.ListArray.from_arrays(offsets, keys)], schema=self.schema)
        self.out.write_table(table, max_chunksize=BATCH)
        self.parts = [ids[real:].tobytes()]
        self.waiting = len(ids) - real
        self.ends = [(end - size, key) for end, key in self.ends[len(done):]]

    def close(self) -> None:
        if self.waiting:
            self._write(-(-self.waiting // self.length))
        self.out.close()


def write_sequences(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, key: str = "doc_id",
                    text: str = "text", length: int = LENGTH) -> DataFrame:
    """Encode all documents in key order, NULL keys first, into files under ``folder``, a URI.

    Each document's ids are followed by ``end_id``.  Returns one row per file: (part, path,
    documents, tokens).  Ranges of keys are dealt to tasks, and each task writes one file under another
    name and then renames it, so a repeated task leaves one whole file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        filesystem, root = fs.FileSystem.from_uri(folder)
        path, writer, cache = f"{root}/part-{part:07d}.arrow", None, _cache(tokenizer_path)
        last = np.array([end_id], cache.kind).tobytes()
        attempt = f"{path}.{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            if writer is None and batch.num_rows:
                filesystem.create_dir(root, recursive=True)
                sink = filesystem.open_output_stream(attempt)
                writer = SequenceWriter(sink, cache.kind, batch.column(0).type, length)
            for k, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                writer.add(k, cache.encode(x.decode(errors="replace")) + last)
        if writer:
            writer.close()
            sink.close()
            filesystem.move(attempt, path)
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/part-{part:07d}.arrow"],
                                              "documents": [writer.documents], "tokens": [writer.tokens]})

    rows = docs.select(F.col(key).alias("key"), text_bytes(text).alias("text"))
    order = ["key", F.xxhash64("text")]
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(write, "part long, path string, documents long, tokens long"), "sequence-files")


def read_batches(uri: str) -> Iterator[pa.RecordBatch]:
    """The record batches of a file, as views of its memory map where the file is local."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    local = isinstance(filesystem, fs.LocalFileSystem)
    with pa.memory_map(path) if local else filesystem.open_input_stream(path) as source:
        yield from pa.ipc.open_stream(source)


def sequence(batches: list[pa.RecordBatch], i: int) -> tuple[np.ndarray, pa.Array]:
    """Sequence ``i`` of a file's batches: its ids, as a view, and its mask."""
    batch, row = batches[i // BATCH], i % BATCH
    return batch.column(0)[row].values.to_numpy(), batch.column(1)[row].values


def read_documents(files: DataFrame, key: str = "doc_id", key_type: str = "long") -> DataFrame:
    """The documents in the files of ``write_sequences``: (key, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before; ``ids_crc32`` is over the ids as little-endian
    32-bit integers.  One task reads one file, batch by batch.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listed in batches:
            for path, start in zip(listed.column("path").to_pylist(), listed.column("start").to_pylist()):
                crc = size = 0
                for batch in read_batches(path):
                    ids = batch.column(0).flatten().to_numpy().astype("<u4")
                    real = batch.column(1).flatten().true_count
                    length, at, out = len(ids) // batch.num_rows, 0, []
                    for row, (ends, keys) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                        for end, k in zip(ends, keys):
                            end += row * length
                            crc, size = zlib.crc32(ids[at:end], crc), size + end - at
                            out.append((k, start, size, crc))
                            start, at, crc, size = start + size, end, 0, 0
                    crc, size = zlib.crc32(ids[at:real], crc), size + real - at
                    if out:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*out), (batch.schema.field("keys").type.value_type, *[pa.int64()] * 3))],
                            [key, "start", "n_tokens", "ids_crc32"])

    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")  # one row per file
    return (files.select("path", before.alias("start")).repartition(max(files.count(), 1))
            .mapInArrow(read, f"`{key}` {key_type}, start long, n_tokens long, ids_crc32 long"))


def round_trip(docs: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the documents to a new folder and read them back."""
    files = write_sequences(docs, tokenizer_path, work_dir(docs.sparkSession, "sequences"), end_id, key, text)
    return read_documents(files, key, docs.schema[key].dataType.simpleString())
