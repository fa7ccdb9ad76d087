"""float32 vectors to and from little-endian bytes, as Arrow-batched pandas UDFs.

Spark has no built-in that exposes a float's IEEE bits, so encoding and decoding run in
Python workers, one Arrow batch of vectors at a time, with NumPy doing the byte work.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tasks receive this module's functions by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The quiet NaN written for a missing value: bytes 00 00 c0 7f.
MISSING_FLOAT32 = np.frombuffer(bytes.fromhex("0000c07f"), dtype="<f4")[0]


def encode_vector(values) -> bytes:
    """One vector as consecutive little-endian float32 values; NaN written as 0000c07f."""
    arr = np.asarray([np.nan if v is None else v for v in values], dtype="<f4")
    arr[np.isnan(arr)] = MISSING_FLOAT32
    return arr.tobytes()


def decode_vector(content: bytes) -> np.ndarray:
    return np.frombuffer(content, dtype="<f4")


@F.pandas_udf(T.BinaryType())
def float32_bytes(vectors: pd.Series) -> pd.Series:
    """array<float> -> BINARY of little-endian float32 values."""
    return vectors.map(lambda v: None if v is None else encode_vector(v))


@F.pandas_udf(T.ArrayType(T.FloatType()))
def float32_values(contents: pd.Series) -> pd.Series:
    """BINARY of little-endian float32 values -> array<float>."""
    return contents.map(lambda b: None if b is None else decode_vector(bytes(b)).astype(np.float32))
