"""The classifier's accuracy on held-out rows, and odd input."""

from __future__ import annotations

import random

import numpy as np

from rows import ODD, documents, prose
from voltide.llm import quality


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for k in range(400):
        text, good = prose(rng, rng.randrange(10, 300)), k % 5 > 0
        rows.append((k, text if good else " | ".join(text.split())))
        labels.append((k, int(good)))
    docs = documents(spark, rows)
    known = spark.createDataFrame([*labels[:200], (None, 1), (3, None)], "doc_id long, quality int")
    model = quality.train(docs, known)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", model.column("text").alias("s")).collect()}
    held = labels[200:]
    assert np.mean([(scores[k] >= 0.7) == y for k, y in held]) > 0.97
    odd = documents(spark, ODD).select(model.column("text").alias("s")).collect()
    assert len(odd) == len(ODD) and all(0 <= r.s <= 1 for r in odd)


def test_one_class_or_none():
    places = [quality.indicators(b"some text"), quality.indicators(b"")]
    assert quality.fit([], np.array([], int)).score(places[0]) == 0.5
    assert quality.fit(places, np.array([1, 1])).score(places[1]) > 0.7
    assert quality.fit(places, np.array([0, 0])).score(places[0]) < 0.3
