"""Mix sources to target weights with weighted sampling without replacement.

Every source has a target number of words.  Whole epochs of the source come first; the rest is a
weighted sample by A-Res (P. Efraimidis and P. Spirakis, 2006): a document's key is an exponential
variate divided by its quality weight, and documents are taken in key order until the budget is met.
The document that would exceed it is left out, and the rest is filled from those behind it that still fit.
"""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.llm.text import text_bytes, words
from voltide.session import stored

MOST_EPOCHS = 3
#: Key ranges per source.  Only the range in which a budget ends is sorted.
RANGES = 4096
#: Times that what is left of a budget is filled; each time less is left than the smallest document passed over.
FILLS = 6
_MARKS = (string.digits + string.punctuation).encode()


def measured(texts: Column) -> Column:
    """Words of a text, and its quality weight: the share of its bytes that aren't digits or punctuation."""
    @F.pandas_udf("size long, weight double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "size": pd.Series([len(words(x)) for x in texts], dtype="int64"),
            "weight": pd.Series([(len(x.translate(None, _MARKS)) + 1) / (len(x) + 1) for x in texts], dtype="float64")})
    return measure(texts)


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Words for each source.

    Sources in order of code points, NULL last, take ``weights`` in turn and share the sum of all
    sizes.  None gets more than ``MOST_EPOCHS`` times its size; the rest of the sources share what is
    over, by weight, until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out, left, free = {}, float(sum(sizes.values())), order
    while free:
        unit = left / sum(weight[s] for s in free)
        over = [s for s in free if unit * weight[s] > MOST_EPOCHS * sizes[s]]
        if not over:
            return out | {s: unit * weight[s] for s in free}
        for s in over:
            out[s] = float(MOST_EPOCHS * sizes[s])
            left -= out[s]
        free = [s for s in free if s not in out]
    return out


def mixture(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
            weights: tuple[float, ...] = (1, 2, 3), seed: int = 11, carry: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each row: (key, source, size, source_size, target, copies, taken).

    Sizes are numbers of words.  ``copies`` counts whole epochs plus the sampled one, and
    ``taken`` is copies times size.  Keys hash the row's key and text, so reruns agree; equal rows are
    interchangeable.  Texts without words weigh nothing and go with their source's epochs.
    ``carry`` names further columns to keep.  One row per source is all that the driver sees.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.col(text), F.lit(seed)), 11) + 0.5) / F.lit(2.0 ** 53)
    rows = stored(
        docs.select(F.col(key).alias("key"), F.col(source).alias("source"), *carry, uniform.alias("uniform"),
                    measured(text_bytes(text)).alias("m"))
        .select("key", "source", *carry, "m.size", (-F.log("uniform") / F.col("m.weight")).alias("turn"))
        .withColumn("range", F.floor((1 - F.exp(-F.col("turn"))) * RANGES)), "mix-rows")
    sizes = {r.source: r.size for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    wanted = targets(sizes, weights)
    epochs = {s: int(t // sizes[s]) if sizes[s] else 1 for s, t in wanted.items()}
    kind = docs.schema[source].dataType.simpleString()
    budgets = {s: t - epochs[s] * sizes[s] for s, t in wanted.items()}
    rows = rows.withColumn("sampled", F.lit(False))
    for _ in range(FILLS):
        rows = stored(_filled(rows, budgets, kind), "mix-sample")
        added = {r.source: r.size for r in rows.filter("added").groupBy("source").agg(F.sum("size").alias("size")).collect()}
        budgets = {s: b - added.get(s, 0) for s, b in budgets.items()}
        rows = rows.drop("added")
        if not added:
            break
    plan = docs.sparkSession.createDataFrame([(s, sizes[s], t, epochs[s]) for s, t in wanted.items()],
                                             f"of {kind}, source_size long, target double, epochs int")
    return (rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")))  # one row per source
            .withColumn("copies", F.col("epochs") + F.col("sampled").cast("int"))
            .select(F.col("key").alias(key), F.col("source").alias(source), *carry, "size", "source_size", "target",
                    "copies", (F.col("copies") * F.col("size")).cast("long").alias("taken")))


def _filled(rows: DataFrame, budgets: dict[str | None, float], kind: str) -> DataFrame:
    """Sample more rows, in key order, of those that fit into what is left of their source's budget; ``added`` marks them."""
    plan = rows.sparkSession.createDataFrame(list(budgets.items()), f"of {kind}, budget double")
    same = F.col("source").eqNullSafe(F.col("of"))
    open_rows = rows.join(F.broadcast(plan), same).withColumn("fits", F.expr("not sampled and size > 0 and size <= budget")).drop("of")
    ranges = open_rows.filter("fits").groupBy("source", "range", "budget").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    ends = (ranges.withColumn("before", before).filter("before <= budget and budget < before + words")
            .select(F.col("source").alias("of"), F.col("range").alias("last"), "before"))
    open_rows = open_rows.join(F.broadcast(ends), same, "left").drop("of")  # one row per source at most
    # The sum within a range is only read in the last one; the other ranges are whole or out.
    within = F.sum("size").over(Window.partitionBy("source", "range").orderBy("turn", "key", "size").rowsBetween(Window.unboundedPreceding, 0))
    at_end = open_rows.filter("fits and range = last").withColumn("within", within).withColumn("added", F.expr("before + within <= budget")).drop("within")
    others = open_rows.filter("not fits or range <> last or last is null").withColumn("added", F.expr("fits and (last is null or range < last)"))
    return at_end.unionByName(others).withColumn("sampled", F.expr("sampled or added")).drop("fits", "budget", "last", "before")


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = (1, 2, 3), seed: int = 11) -> DataFrame:
    """``docs`` with each row as often as the mixture takes it."""
    numbered = stored(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("n")), "mix-docs")
    flat = numbered.select("n", *[F.col("row")[c].alias(a) for c, a in ((key, "k"), (text, "t"), (source, "s"))])
    copies = mixture(flat, "k", "t", "s", weights, seed, carry=("n",)).filter("copies > 0").select("n", "copies")
    return (numbered.join(copies, "n")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
