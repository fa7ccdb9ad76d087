"""Forecast implied volatility some sessions ahead, learned month by month from what was known before.

A linear model says how much of the gap between today's volatility and its means over several spans closes within the
horizon.  Least squares needs only sums of products.  They are added up per month in Spark, so a model of all earlier
months comes from one small row for each of them, however many symbols there are.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON = 5
#: A month with fewer known outcomes before it gets no forecast.
LEAST_ROWS = 50
#: Rows over which a symbol's volatility is averaged; None: all so far.
SPANS = (5, 20, 60, None)

_INPUTS = ["one", *(f"gap_{span or 'all'}" for span in SPANS)]
_PAIRS = list(combinations_with_replacement([*_INPUTS, "change"], 2))


def forecast_examples(aligned: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Each aligned row with a volatility: the model's inputs, and the outcome ``horizon`` rows later with its date.

    The windows sort one symbol's sessions.
    """
    in_order = Window.partitionBy("symbol").orderBy("date")
    gaps = {f"gap_{span or 'all'}": F.avg("atm_iv_30d").over(in_order.rowsBetween(1 - span if span else Window.unboundedPreceding, 0))
            - F.col("atm_iv_30d") for span in SPANS}
    ahead = {"actual": F.lead("atm_iv_30d", horizon).over(in_order), "known": F.lead("date", horizon).over(in_order)}
    return aligned.select("symbol", "date", "atm_iv_30d").withColumns({**gaps, **ahead, "one": F.lit(1.0)}) \
        .filter("atm_iv_30d is not null").withColumn("month", F.trunc("date", "month"))


def _weights(moments) -> list[float]:
    """Least squares from the sums of products of all inputs and the change to explain."""
    size = len(_INPUTS)
    full = np.zeros((size + 1, size + 1))
    full[np.triu_indices(size + 1)] = moments
    full = full + np.triu(full, 1).T
    return [float(w) for w in np.linalg.lstsq(full[:size, :size], full[:size, size], rcond=1e-9)[0]]


def iv_forecast(examples: DataFrame, least_rows: int = LEAST_ROWS) -> DataFrame:
    """Every example's forecast, by a model of the outcomes known before its month; NULL if they are too few."""
    spark = examples.sparkSession
    products = [F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in _PAIRS]
    sums = examples.filter("actual is not null").withColumn("change", F.col("actual") - F.col("atm_iv_30d")) \
        .groupBy(F.trunc("known", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"), *products)
    # One row per calendar month.
    known = [(row[0], row[1], np.array(row[2:])) for row in sums.collect()]
    models = []
    for (month,) in examples.select("month").distinct().collect():
        before = [(n, moments) for at, n, moments in known if at < month]
        if sum(n for n, _ in before) >= max(least_rows, 1):
            models.append((month, _weights(sum(moments for _, moments in before))))
    table = spark.createDataFrame(models, "month date, weights array<double>")
    change = sum((F.col("weights")[i] * F.col(name) for i, name in enumerate(_INPUTS)), F.lit(0.0))
    return examples.join(F.broadcast(table), "month", "left").select(
        "symbol", "date", "atm_iv_30d", "actual", (F.col("atm_iv_30d") + change).alias("forecast"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean error per month of the forecasts and of taking today's volatility instead."""
    return forecasts.filter("forecast is not null and actual is not null").groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("atm_iv_30d") - F.col("actual"))).alias("unchanged_error"))
