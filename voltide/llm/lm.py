"""Score texts with a word bigram model, smoothed by deleted interpolation.

The chance of a word after another one mixes three estimates: the bigram's relative frequency, the
word's, and an equal share for each known word and one unknown word.  The mixture weights depend on how
often the context occurs.  Expectation-maximisation fits them to held-out counts: each block of
documents is held out in turn and predicted from the counts of all others.  (F. Jelinek and R. Mercer,
Interpolated Estimation of Markov Source Parameters, 1980.)

Counting all bigrams takes one exchange of packed arrays.  Documents are dealt into blocks.  Each block
asks for the counts of its distinct words and bigrams, in one sorted array per range of hashes; the
task of a range adds up all blocks' own counts and answers each block in the order it asked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltide.llm.text import text_bytes, words
from voltide.session import stored

BLOCK_MB = 16
#: Keys of words are odd, keys of bigrams and of the start even.
_END, _START = np.uint64(xxhash.xxh64_intdigest(b"end of text") | 1), np.uint64(2)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Contexts with 2^i to 2^(i+1) - 1 occurrences share mixture weights; bucket 0 holds unseen ones.
_BUCKETS = 64
#: Steps per doubling to which counts are rounded in the table of held-out counts.
_STEPS = 8


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte: all first bytes, then all second ones, so that small numbers compress well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes()


def _unpack(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """The distinct numbers, ascending."""
    ordered = np.sort(numbers)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]]


def _places(keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Where each number stands in the sorted keys; looked up in order, which is kind to the cache."""
    order, out = np.argsort(numbers), np.empty(len(numbers), np.int64)
    out[order] = np.searchsorted(keys, numbers[order])
    return out


class Block:
    """The tokens of a block of documents: every text's words and one end."""

    def __init__(self, table: pa.Table):
        self.docs = table
        parts, end = [], np.array([_END])
        for text in table.column("text"):
            found = words(text.as_py())
            parts += [np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)) | np.uint64(1), end]
        self.lengths = np.array([len(p) + 1 for p in parts[::2]])
        self.tokens = np.concatenate(parts)
        self.starts = np.cumsum(self.lengths) - self.lengths
        before = np.roll(self.tokens, 1)
        before[self.starts] = _START
        pairs = (before ^ (before >> np.uint64(31))) * _FACTOR + self.tokens
        self.pairs = ((pairs ^ (pairs >> np.uint64(29))) * _FACTOR) & ~np.uint64(1)
        self.training = ~np.repeat(table.column("held_out").to_numpy(), self.lengths)
        self.first = np.zeros(len(self.tokens), bool)
        self.first[self.starts] = True

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys, ascending, and how often each occurs in the block's training documents."""
        starts = np.full(int(self.first.sum()), _START)
        keys = _distinct(np.concatenate([self.tokens, self.pairs, starts[:1]]))
        seen = np.sort(np.concatenate([self.tokens[self.training], self.pairs[self.training], starts[:int((self.first & self.training).sum())]]))
        return keys, (np.searchsorted(seen, keys, "right") - np.searchsorted(seen, keys)).astype(np.uint32)


def _bounds(keys: np.ndarray, slots: int) -> np.ndarray:
    """Where each of ``slots`` equal ranges of hashes begins in sorted keys."""
    edges = [i * 2 ** 64 // slots for i in range(1, slots)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(edges, np.uint64)), [len(keys)]])


def _requests(slots: int):
    def ask(table: pa.Table) -> pa.Table:
        keys, counts = Block(table).keys()
        steps = np.diff(keys, prepend=np.uint64(0))
        at = _bounds(keys, slots)
        steps[at[:-1][at[:-1] < len(keys)]] = keys[at[:-1][at[:-1] < len(keys)]]  # each range begins with a whole key
        rows = [(i, _pack(steps[a:b]), _pack(counts[a:b])) for i, (a, b) in enumerate(zip(at, at[1:])) if b > a]
        slot, asked, own = zip(*rows)
        return pa.table({"slot": pa.array(slot, pa.int32()), "block": pa.array([table.column("block")[0].as_py()] * len(rows), pa.int32()),
                         "keys": pa.array(asked, pa.binary()), "counts": pa.array(own, pa.binary())})
    return ask


def _answers(table: pa.Table) -> pa.Table:
    """The sums over all blocks for one range, in each block's order; under block -1 the number of known words."""
    keys = [np.cumsum(_unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in table.column("keys")]
    own = np.concatenate([_unpack(c.as_py(), np.uint32) for c in table.column("counts")])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(at, own, len(distinct)).astype(np.uint64)
    known = int(((distinct & np.uint64(1) == 1) & (sums > 0)).sum())
    ends = np.cumsum([len(k) for k in keys])
    totals = [_pack(sums[at[e - len(k):e]]) for k, e in zip(keys, ends)]
    slot = table.column("slot")[0].as_py()
    return pa.table({"slot": pa.array([slot] * (len(keys) + 1), pa.int32()),
                     "block": pa.array([*table.column("block").to_pylist(), -1], pa.int32()),
                     "totals": pa.array([*totals, _pack(np.array([known], np.uint64))], pa.binary())})


def _rounded(counts: np.ndarray) -> np.ndarray:
    """Logs of counts in steps, from 1; 0 for 0."""
    return np.where(counts > 0, np.round(np.log2(np.maximum(counts, 1)) * _STEPS) + 1, 0).astype(np.int64)


def _bucket(contexts: np.ndarray) -> np.ndarray:
    return np.where(contexts > 0, np.floor(np.log2(np.maximum(contexts, 1))) + 1, 0).astype(np.int64)


def _counted(key_type: pa.DataType):
    """Each document of a block with the counts of its tokens, and the block's held-out counts as one row more."""
    def count(docs: pa.Table, answers: pa.Table) -> pa.Table:
        schema = pa.schema([("key", key_type), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                            ("counts", pa.binary()), ("cells", pa.list_(pa.int64())), ("cell_counts", pa.list_(pa.int64())), ("vocabulary", pa.int64())])
        if not docs.num_rows:
            known = sum(int(_unpack(t.as_py(), np.uint64)[0]) for t in answers.column("totals"))
            return pa.Table.from_pylist([{"vocabulary": known}], schema)
        block = Block(docs)
        keys, own = block.keys()
        totals = np.concatenate([_unpack(t.as_py(), np.uint64) for t in answers.sort_by("slot").column("totals")]).astype(np.int64)
        word, pair = _places(keys, block.tokens), _places(keys, block.pairs)
        start = np.searchsorted(keys, _START)
        context = np.roll(word, 1)
        context[block.starts] = start
        packed = np.stack([totals[pair], totals[word]]).astype(np.uint64)
        ends = np.cumsum(block.lengths)
        starts_seen = np.array([totals[start]], np.uint64)
        counts = [zlib.compress(_pack(np.concatenate([starts_seen, packed[:, a:b].ravel()])), 1) for a, b in zip(block.starts, ends)]
        rest, use = totals - own, block.training
        cells, n = np.unique((_bucket(rest[context[use]]) << 40) | (_rounded(rest[context[use]]) << 26) | (_rounded(rest[pair[use]]) << 13) | _rounded(rest[word[use]]),
                             return_counts=True)
        rows = pa.table({"key": docs.column("key").cast(key_type), "held_out": docs.column("held_out"), "n_tokens": pa.array(block.lengths, pa.int64()),
                         "n_known": pa.array(np.add.reduceat(totals[word] > 0, block.starts, dtype=np.int64)), "counts": pa.array(counts, pa.binary()),
                         **{f.name: pa.nulls(docs.num_rows, f.type) for f in list(schema)[5:]}}).cast(schema)
        held = pa.Table.from_pylist([{"cells": cells.tolist(), "cell_counts": n.tolist()}], schema)
        return pa.concat_tables([rows, held])
    return count


def mixture_weights(cells: np.ndarray, n: np.ndarray, tokens: int, vocabulary: int, rounds: int = 60) -> np.ndarray:
    """Weights of bigram, word and equal share by context bucket, by expectation-maximisation."""
    bucket, context, pair, word = cells >> 40, cells >> 26 & 0x3FFF, cells >> 13 & 0x1FFF, cells & 0x1FFF
    count = lambda x: np.where(x > 0, 2.0 ** ((x - 1) / _STEPS), 0.0)
    chances = np.stack([np.minimum(count(pair) / np.maximum(count(context), 1), 1), count(word) / max(tokens, 1),
                        np.full(len(cells), 1 / (vocabulary + 1))], 1)
    weights = np.full((_BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[bucket] * chances
        share *= (n / share.sum(1))[:, None]
        # One more token for each estimate keeps every weight above zero.
        weights = 1.0 + np.stack([np.bincount(bucket, share[:, j], _BUCKETS) for j in range(3)], 1)
        weights /= weights.sum(1, keepdims=True)
    return weights


def score(docs: DataFrame, held_out: str, key: str = "doc_id", text: str = "text", block_mb: int = BLOCK_MB) -> DataFrame:
    """Score every text with a model of the rows where the boolean column ``held_out`` is false.

    Returns (key, held_out, n_tokens, n_known, train_tokens, base_score, score).  Tokens are a text's words
    and one end.  ``base_score`` is the log10 chance under single words with one added to each count, ``score``
    that under the bigram model.  NULL counts as an empty text, which has the end as its only token.
    Equal rows share a block.  A task holds one block of about ``block_mb`` MB of text, and the exchange has a
    row for each pair of blocks, so let blocks grow with the root of the input's size.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text_bytes(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(8, math.ceil(size / (block_mb << 20)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(blocks)).cast("int"))
    answers = (rows.groupBy("block").applyInArrow(_requests(blocks), "slot int, block int, keys binary, counts binary")
               .groupBy("slot").applyInArrow(_answers, "slot int, block int, totals binary"))
    counted = stored(
        rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            _counted(pa_type(docs, key)), f"key {kind}, held_out boolean, n_tokens long, n_known long, counts binary, cells array<long>, cell_counts array<long>, vocabulary long"),
        "token-counts")
    totals = counted.agg(F.sum(F.expr("if(held_out, 0, n_tokens)")), F.sum("vocabulary")).first()
    tokens, vocabulary = totals[0] or 0, totals[1] or 0
    # Rounding bounds the number of cells, whatever the number of tokens.
    cells = (counted.select(F.explode(F.arrays_zip("cells", "cell_counts")).alias("c")).groupBy("c.cells")
             .agg(F.sum("c.cell_counts").alias("n")).toPandas())
    weights = mixture_weights(cells["cells"].to_numpy(np.int64), cells["n"].to_numpy(np.int64), tokens, vocabulary)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, full = [], []
            for data in batch.column("counts"):
                counts = _unpack(zlib.decompress(data.as_py()), np.uint64)
                pair, word = counts[1:].reshape(2, -1).astype(np.float64)
                context = np.concatenate([counts[:1].astype(np.float64), word[:-1]])
                weight = weights[_bucket(context)]
                chance = weight[:, 0] * pair / np.maximum(context, 1) + weight[:, 1] * word / max(tokens, 1) + weight[:, 2] / (vocabulary + 1)
                full.append(float(np.log10(chance).sum()))
                base.append(float(np.log10((word + 1) / (tokens + vocabulary + 1)).sum()))
            out = [*batch.columns[:4], pa.array([tokens] * batch.num_rows, pa.int64()), pa.array(base, pa.float64()), pa.array(full, pa.float64())]
            yield pa.RecordBatch.from_arrays(out, [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (counted.filter("counts is not null").select("key", "held_out", "n_tokens", "n_known", "counts")
            .mapInArrow(scored, f"`{key}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def pa_type(df: DataFrame, column: str) -> pa.DataType:
    """The Arrow type of a column."""
    return df.select(column).limit(0).toArrow().schema.field(0).type
