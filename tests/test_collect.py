"""Collection run with a stub fetch function standing in for the vendor's service."""

from __future__ import annotations

import sys

import pandas as pd
import pytest
from pyspark import cloudpickle

from voltide.operators.ingest import chain_conform, collect_status

# The stub travels to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stub_fetch(symbol):
    # Made-up vendor answers: one good chain, one failure, one missing and one empty chain.
    if symbol == "BOOM":
        raise ConnectionError("vendor unavailable")
    if symbol == "NONE":
        return None, {"NONE": "Quote not found"}
    if symbol == "EMPT":
        return pd.DataFrame(), {"EMPT": {"regularMarketPrice": 5.0}}
    if symbol == "HALF":
        return pd.DataFrame({"expiration": ["2030-01-18"], "bid": ["1"]}), None
    chain = pd.DataFrame({
        "expiration": ["2030-01-18", "2030-01-18 00:00:00", "N/A"],
        "optionType": ["calls", "puts", "CALL"],
        "strike": ["100", "1,200", "95.5"],
        "bid": ["1.0", "NaN", "-"],
        "ask": ["1.2", "2.0", ""],
        "lastPrice": ["1.1", "2.1", "3e-1"],
        "volume": ["10", None, "7"],
        "openInterest": ["100", "200", "N/A"],
        "impliedVolatility": ["0.25", "0.3", "0"],
        "inTheMoney": [True, None, False],
        "contractSymbol": ["GOOD300118C100", "GOOD300118P1200", None],
    })
    return chain, {symbol: {"regularMarketPrice": 101.5}}


def test_universe_sources_and_their_precedence(spark, tmp_path):
    from voltide.operators.ingest import resolve_universe

    def symbols(df):
        return [r.symbol for r in df.collect()]

    assert symbols(resolve_universe(spark, "zed,\tBRK.B ,7203,zed,,Zed")) == ["7203", "BRK.B", "ZED"]
    listing = tmp_path / "universe.txt"
    listing.write_text("vix9\n#old: KO\n   \n\tna\r\nVIX9\n")  # made up for the test
    assert symbols(resolve_universe(spark, list_path=str(listing))) == ["NA", "VIX9"]
    assert symbols(resolve_universe(spark, "only", list_path=str(listing), default=["rest"])) == ["ONLY"]
    assert symbols(resolve_universe(spark, default=["rest"])) == ["REST"]
    with pytest.raises(FileNotFoundError):
        resolve_universe(spark, list_path=str(tmp_path / "absent.txt"))
    with pytest.raises(ValueError):
        resolve_universe(spark)
