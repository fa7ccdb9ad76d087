"""Passages that documents share, also with small changes, by collinear chaining of seeds.

Seeds are runs of four words.  A fourth of all runs are seeds, whatever stands around them, so texts with many
changed words still share some; where a stretch has none, its run with the smallest hash is one.  A seed is matched with
one document, however many have it: among earlier ones, those that agree for most words after the seed, and the first of these.
So a passage with many copies gives as many matches as copies, and documents that share only the short run don't hide the one
with the whole passage.  Matches of two documents are merged along diagonals and chained in order: a chain gains by the words of
each and pays for gaps, and a Fenwick tree finds the best chain to extend.  Chains are then aligned word by word and
divided where too few words agree, so each passage between two documents is found by itself.

Looking up seeds takes one exchange of packed arrays.  Documents are dealt into blocks.  Each block sends
its distinct seeds with their first places, in one sorted array per range of hashes; the task of a range compares all
blocks' seeds and answers each block in the order it asked.  So a seed that very many documents hold counts once per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltide.llm.text import text_bytes, words
from voltide.session import stored

#: Words of a seed, and how many words from its first one on are compared when several documents have it.
SEED, AROUND = 4, (6, 8, 16, 32)
#: Words that the matches of a chain reach over at least, if it is to be aligned.
LEAST_GAIN = 8
#: Price of each word between two seeds, in words gained, for either text.
GAP_COST = 0.05
#: Matches on one diagonal with at most so many words between their starts are one.
_NEAR = 12
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Words left out of either text between two runs of equal words, the fewest first.
_EDITS = sorted(((d, e) for d in range(9) for e in range(9) if d or e), key=lambda v: (max(v), abs(v[0] - v[1])))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of runs, each made of two shorter ones."""
    mixed = (left ^ (left >> np.uint64(31))) * _FACTOR
    return (mixed ^ (mixed >> np.uint64(29))) * _FACTOR + right


def seeds(text: bytes, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the text's seeds, 16 bits for each longer run from the same word on, and the places of the first words."""
    found = words(text)
    count = len(found) - SEED + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int32)
    runs = {1: np.zeros(len(found) + 2 * AROUND[-1], np.uint64)}
    runs[1][:len(found)] = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    for n, m in ((1, 1), (2, 2), (4, 2), (4, 4), (8, 8), (16, 16)):
        right = runs[m][n:]
        runs[n + m] = _joined(runs[n][:len(right)], right)
    short = runs[SEED][:count]
    kept = short >> np.uint64(62) == 0
    width = min(max(shortest - AROUND[-1], 0) + 1, count)  # so a passage without changes has one that sees its longest run
    windows = np.lib.stride_tricks.sliding_window_view(short, width)
    empty = np.flatnonzero(~np.lib.stride_tricks.sliding_window_view(kept, width).any(1))
    kept[empty + windows[empty].argmin(1)] = True
    places = np.flatnonzero(kept)
    after = np.zeros(len(places), np.uint64)
    for n in AROUND:
        after = after << np.uint64(16) | runs[n][places] >> np.uint64(48)
    return _joined(short[places], short[places]) & ~np.uint64(0xFFFF), after, places.astype(np.int32)


def chains(xs: list[int], ys: list[int], gains: list[int]) -> list[list[int]]:
    """The best chains of matches (x, y), each a list of their indexes; ``xs`` must ascend, and ``ys`` descend where it stays.

    Both places ascend along a chain.  Every match is in one chain, the best first.
    """
    ranks = {y: i + 1 for i, y in enumerate(sorted(set(ys)))}
    size = len(ranks) + 1
    best, owner = [float("-inf")] * size, [-1] * size  # a Fenwick tree of maxima over the ranks of y
    scores, before = [], []
    for i, (x, y) in enumerate(zip(xs, ys)):
        paid = GAP_COST * (x + y)
        top, last, r = 0.0, -1, ranks[y] - 1
        while r:
            if best[r] - paid > top:
                top, last = best[r] - paid, owner[r]
            r &= r - 1
        scores.append(gains[i] + top)
        before.append(last)
        value, r = gains[i] + top + paid, ranks[y]
        while r < size:
            if value > best[r]:
                best[r], owner[r] = value, i
            r += r & -r
    used, out = [False] * len(xs), []
    for i in sorted(range(len(xs)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def _follow(a: list[bytes], b: list[bytes]) -> list[tuple[int, int, int]]:
    """Runs of equal words from the start of two texts on: places in both, and length.

    After each run the smallest edit is taken that makes two words agree again; without one, it ends.
    """
    i = j = 0
    runs = []
    while True:
        start = i
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i += 1
            j += 1
        if i > start:
            runs.append((start, j - i + start, i - start))
        for d, e in _EDITS:
            if a[i + d:i + d + 1] == b[j + e:j + e + 1] and len(again := a[i + d:i + d + 2]) == 2 and again == b[j + e:j + e + 2]:
                if d == e:
                    runs += [(i + k, j + k, 1) for k in range(d) if a[i + k] == b[j + k]]
                i += d
                j += e
                break
        else:
            return runs


def align(a: list[bytes], b: list[bytes], xs: list[int], ys: list[int]) -> list[tuple[int, int, int]]:
    """Runs of equal words in two texts along a chain, from before its first match to behind its last."""
    i = j = 0
    runs = []
    for x, y in zip(xs, ys):
        if x >= i and y >= j and (on := _follow(a[x:], b[y:])):
            back = _follow(a[i:x][::-1], b[j:y][::-1])
            runs += [(x - p - n, y - q - n, n) for p, q, n in reversed(back)]
            runs += [(x + p, y + q, n) for p, q, n in on]
            i, j = runs[-1][0] + runs[-1][2], runs[-1][1] + runs[-1][2]
    return runs


def parts(runs: list[tuple[int, int, int]], shortest: int, least_equal: float) -> list[tuple[int, int, int, int, float]]:
    """Passages among aligned runs: bounds in both texts, and the share of equal words.

    Each begins at the first run from which one is long and equal enough, and goes as far as it stays so.
    """
    if sum(n for *_, n in runs) < least_equal * shortest:
        return []
    x, y, n = np.array(runs).T
    equal, i, out = np.append(0, np.cumsum(n)), 0, []
    while i < len(n):
        length = x[i:] + n[i:] - x[i]
        share = (equal[i + 1:] - equal[i]) / np.maximum(length, y[i:] + n[i:] - y[i])
        fit = np.flatnonzero((length >= shortest) & (share >= least_equal))
        if not len(fit):
            i += 1
            continue
        last = after = i + int(fit[-1])
        # Runs at the edges that are shorter than the other words next to them don't belong to it.
        while i < last and x[last] + n[last] - x[i + 1] >= shortest and 2 * n[i] < max(x[i + 1] - x[i], y[i + 1] - y[i]):
            i += 1
        while i < last and x[last - 1] + n[last - 1] - x[i] >= shortest and \
                2 * n[last] < max(x[last] + n[last] - x[last - 1] - n[last - 1], y[last] + n[last] - y[last - 1] - n[last - 1]):
            last -= 1
        start, end, other_start, other_end = (int(v) for v in (x[i], x[last] + n[last], y[i], y[last] + n[last]))
        out.append((start, end, other_start, other_end, float(equal[last + 1] - equal[i]) / max(end - start, other_end - other_start)))
        i = after + 1
    return out


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte: all first bytes, then all second ones, so that small numbers compress well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes()


def _unpack(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def _begins(*columns: np.ndarray) -> np.ndarray:
    """Where a new group of equal rows begins in sorted columns."""
    changed = np.zeros(max(len(columns[0]) - 1, 0), bool)
    for c in columns:
        changed |= c[1:] != c[:-1]
    return np.append(True, changed)[:len(columns[0])]


class Block:
    """All seeds of a block of documents, sorted, and which of them is the first of its kind."""

    def __init__(self, table: pa.Table, shortest: int):
        keys = table.column("key").to_numpy()
        found = [seeds(t.as_py(), shortest) for t in table.column("text")]
        self.row = np.repeat(np.arange(len(found)), [len(s) for s, *_ in found])
        seed, after, place = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((place, keys[self.row], after, seed))
        self.row, self.seed, self.after, self.place = self.row[order], seed[order], after[order], place[order]
        self.key = keys[self.row]
        self.first = np.flatnonzero(_begins(self.seed, self.after))


def _requests(slots: int, shortest: int):
    def ask(table: pa.Table) -> pa.Table:
        block = Block(table, shortest)
        columns = [c[block.first] for c in (block.seed, block.after, block.key, block.place)]
        edges = np.array([i * 2 ** 64 // slots for i in range(1, slots)], np.uint64)
        at = [0, *np.searchsorted(columns[0], edges), len(columns[0])]
        rows = [(i, *(_pack(c) for c in (np.diff(columns[0][a:b], prepend=np.uint64(0)), *(c[a:b] for c in columns[1:]))))
                for i, (a, b) in enumerate(zip(at, at[1:])) if b > a]
        slot, *packed = zip(*rows) if rows else [()] * 5
        return pa.table({"slot": pa.array(slot, pa.int32()), "block": pa.array([table.column("block")[0].as_py()] * len(rows), pa.int32()),
                         **{n: pa.array(c, pa.binary()) for n, c in zip(("seeds", "after", "keys", "places"), packed)}})
    return ask


def _answers(table: pa.Table) -> pa.Table:
    """For each seed asked for: the first document that has it with all words around it, and for that one itself an earlier one.

    Keys and places are given as differences from those asked with, so that they are 0 for seeds that nobody else has.
    """
    lengths = [len(k.as_py()) // 8 for k in table.column("keys")]
    seed = np.concatenate([np.cumsum(_unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in table.column("seeds")])
    after, key, place = (np.concatenate([_unpack(k.as_py(), kind) for k in table.column(name)])
                         for name, kind in (("after", np.uint64), ("keys", np.int64), ("places", np.int32)))
    by_key = np.lexsort((place, key))
    rank = np.empty(len(key), np.int64)
    rank[by_key] = np.arange(len(key))
    order = np.lexsort((after, seed))
    seed, after, rank = seed[order], after[order], rank[order]

    def least(bits: int) -> np.ndarray:
        """The place in ``by_key`` of the first entry that agrees in the seed and the first ``bits`` of what follows."""
        starts = _begins(seed, after >> np.uint64(64 - bits)) if bits else _begins(seed)
        return np.minimum.reduceat(rank, np.flatnonzero(starts))[np.cumsum(starts) - 1]

    first = least(64)
    earlier, agreeing = np.full(len(first), -1), np.zeros(len(first), np.uint8)
    for level in range(len(AROUND) - 1, -1, -1):
        found = least(16 * level)
        better = (earlier < 0) & (key[by_key[found]] < key[by_key[first]])
        earlier[better], agreeing[better] = found[better], level
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    first, earlier, agreeing = by_key[first[back]], earlier[back], agreeing[back]
    second = np.where(earlier < 0, np.arange(len(back)), by_key[earlier])
    columns = {"first_key": key[first] - key, "first_place": place[first] - place, "second_key": key[second] - key,
               "second_place": place[second] - place, "agreeing": agreeing}
    ends = np.cumsum(lengths)
    return pa.table({"slot": table.column("slot"), "block": table.column("block"),
                     **{name: pa.array([_pack(c[e - n:e]) for n, e in zip(lengths, ends)], pa.binary()) for name, c in columns.items()}})


_ANSWER = {"first_key": np.int64, "first_place": np.int32, "second_key": np.int64, "second_place": np.int32, "agreeing": np.uint8}


def _linked(shortest: int):
    def link(docs: pa.Table, answers: pa.Table) -> pa.Table:
        """Chains of each document of the block with the others that its seeds lead to, and the words around them."""
        schema = pa.schema([("key", pa.int64()), ("other", pa.int64()), ("from", pa.int32()), ("words", pa.binary()),
                            ("xs", pa.list_(pa.list_(pa.int32()))), ("ys", pa.list_(pa.list_(pa.int32())))])
        out = []
        if docs.num_rows and answers.num_rows:
            block, answers = Block(docs, shortest), answers.sort_by("slot")
            entry = np.cumsum(_begins(block.seed, block.after)) - 1
            found = {n: np.concatenate([_unpack(a.as_py(), kind) for a in answers.column(n)])[entry] for n, kind in _ANSWER.items()}
            asked_key, asked_place = (c[block.first][entry] for c in (block.key, block.place))
            others = [(asked_key + found[f"{n}_key"], asked_place + found[f"{n}_place"]) for n in ("first", "second")]
            whole = others[0][0] < block.key
            other, y = (np.where(whole, a, b) for a, b in zip(*others))
            level = np.where(whole, len(AROUND), found["agreeing"])
            use = np.flatnonzero(other < block.key)
            use = use[np.lexsort((-y[use], block.place[use], other[use], block.row[use]))]
            row, other, x, y = block.row[use], other[use], block.place[use], y[use]
            pair = np.cumsum(_begins(row, other)) - 1
            reach = np.array((SEED, *AROUND))[level[use]]
            # A short run is no sign of a passage; a long one, or several in a chain, may be.
            sign = np.bincount(pair) > 1
            sign[pair[reach >= LEAST_GAIN]] = True
            bounds = np.append(np.flatnonzero(_begins(row, other)), len(row))
            last, split = -1, []
            for p in np.flatnonzero(sign):
                a, b = bounds[p], bounds[p + 1]
                xs, ys, gains = _merged(x[a:b], y[a:b], reach[a:b])
                linked = [c for c in chains(xs, ys, gains) if sum(gains[i] for i in c) >= LEAST_GAIN]
                if not linked:
                    continue
                if row[a] != last:
                    last, split = row[a], words(docs.column("text")[int(row[a])].as_py())
                start = max(min(xs[c[0]] for c in linked) - 2 * shortest, 0)
                end = max(xs[c[-1]] + gains[c[-1]] for c in linked) + 2 * shortest
                out.append((block.key[use[a]], other[a], start, b" ".join(split[start:end]),
                            [[xs[i] for i in c] for c in linked], [[ys[i] for i in c] for c in linked]))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, schema.types)], schema=schema)
    return link


def _merged(x: np.ndarray, y: np.ndarray, reach: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Matches with those that follow closely on the same diagonal: their first places and the words they reach over."""
    order = np.lexsort((x, x - y))
    x, y, ends = x[order], y[order], (x + reach)[order]
    at = np.flatnonzero(_begins(x - y) | np.append(True, np.diff(x) > _NEAR))
    gains = np.maximum.reduceat(ends, at) - x[at]
    order = np.lexsort((-y[at], x[at]))
    return tuple(c[order].tolist() for c in (x[at], y[at], gains))


@contextmanager
def _batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """What runs meanwhile hands so many rows at a time to Python."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def passages_of(left: list[bytes], at: int, right: list[bytes], xs: list[list[int]], ys: list[list[int]], shortest: int,
                least_equal: float) -> list[tuple[int, int, int, int, float]]:
    """The passages that the chains of two documents lead to, the best chain first.

    A chain that begins within a passage found before is left out, so repetitive texts take no longer than others.
    """
    found, covered = [], np.zeros(len(left) + 1, bool)
    for x, y in zip(xs, ys):
        if not covered[x[0] - at]:
            for start, end, *rest in parts(align(left, right, [i - at for i in x], y), shortest, least_equal):
                covered[start:end] = True
                found.append((start + at, end + at, *rest))
    return found


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 50,
                      least_equal: float = 0.8, block_mb: int | None = None) -> DataFrame:
    """Passages of at least ``shortest`` words that a document shares with one of smaller id.

    Returns (key, start, end, other_<key>, other_start, other_end, equal): places count words from 0, and
    ``equal`` is the share of words that agree, at least ``least_equal``.  Passages that lie within another one of the document are left
    out; of equal ones, that with the smallest other id stays.  The key must be an integer.  Rows with a NULL key are left out, and
    rows that repeat a key count as texts of their own, which aren't compared with each other.

    A task holds one block of about ``block_mb`` MB of text, by default 16 or more: the exchange has a row for each pair of blocks, so blocks
    grow with the root of the input's size.
    """
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("key"), text_bytes(text).alias("text")).filter("key is not null")
    size = docs.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(8, math.ceil(size / ((block_mb or max(16, math.isqrt(size >> 20) // 16)) << 20)))
    rows = docs.withColumn("key", F.col("key").cast("long")).withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(blocks)).cast("int"))
    answers = (rows.groupBy("block").applyInArrow(_requests(blocks, shortest), "slot int, block int, seeds binary, after binary, keys binary, places binary")
               .groupBy("slot").applyInArrow(_answers, "slot int, block int, " + ", ".join(f"{n} binary" for n in _ANSWER)))
    linked = stored(rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _linked(shortest), "key long, other long, from int, words binary, xs array<array<int>>, ys array<array<int>>"), "linked")

    @F.pandas_udf("array<struct<start:int,end:int,other_start:int,other_end:int,equal:double>>")
    def aligned(left: pd.Series, at: pd.Series, texts: pd.Series, xs: pd.Series, ys: pd.Series) -> pd.Series:
        rows, last, split = [], None, []
        for a, start, t, x, y in zip(left, at, texts, xs, ys):
            if t is not last and t != last:
                last, split = t, words(t)
            rows.append([dict(zip(("start", "end", "other_start", "other_end", "equal"), p))
                         for p in passages_of(a.split(), start, split, x, y, shortest, least_equal)])
        return pd.Series(rows, dtype=object)

    # Few documents are the first with a passage.  Their ids are stored, so Spark knows whether they are few enough to broadcast.
    firsts = stored(linked.select(F.col("other").alias("key")).distinct(), "firsts")
    both = rows.join(firsts, "key", "left_semi").select(F.col("key").alias("other"), "text").join(linked, "other") \
        .select("key", "other", F.explode(aligned("words", "from", "text", "xs", "ys")).alias("p"))
    with _batches_of(docs.sparkSession, 500):  # each row holds a whole text
        both = stored(both, "passages")
    # A passage lies within another one if one that begins no later ends no sooner.
    before = Window.partitionBy("key").orderBy("start", F.desc("end"), "other", "other_start", "other_end").rowsBetween(Window.unboundedPreceding, -1)
    return (both.select("key", "p.start", "p.end", "other", "p.other_start", "p.other_end", "p.equal")
            .withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0))).filter("end > reached")
            .select(F.col("key").cast(kind).alias(key), "start", "end", F.col("other").cast(kind).alias(f"other_{key}"), "other_start", "other_end", "equal"))
