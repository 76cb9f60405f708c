"""Indicators on prices that turn flat, against plain loops over the bars (made-up prices)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barsmith.operators import indicators as I
from barsmith.operators.sequence import number_rows


def closes(moving: int, flat: int) -> list[float]:
    rng, price, out = random.Random(7), 100.0, []
    for _ in range(moving):
        price += rng.uniform(-1, 1)
        out.append(price)
    return out + [price] * flat


def rsi(prices: list[float]) -> float:
    gain = loss = 0.0
    for before, now in zip(prices, prices[1:]):
        gain = gain * 13 / 14 + max(now - before, 0) / 14
        loss = loss * 13 / 14 + max(before - now, 0) / 14
    return 100.0 if loss == 0 else 100 - 100 / (1 + gain / loss)


@pytest.fixture(scope="module")
def bars(spark):
    start = dt.datetime(2024, 1, 1)
    prices = closes(300, 4700)
    rows = [("MADEUP", start + dt.timedelta(minutes=i), p, p, p, p, 1.0) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "symbol string, datetime timestamp, open double, high double, low double, close double, volume double")
    return prices, number_rows(df, ["symbol"], ["datetime"])


def test_whole_history_keeps_its_ratio(bars):
    prices, numbered = bars
    got = {r.row_no: r.rsi14 for r in I.bar_indicators(numbered, recursive=True).select("row_no", "rsi14").collect()}
    for row in (13, 299, 1023, 1024, 3071, 3072, 4999):
        assert got[row] == pytest.approx(rsi(prices[: row + 1]), rel=1e-9)


def test_live_buffer_on_flat_prices(bars):
    prices, numbered = bars
    restarted = I.buffer_restart(I.bar_indicators(numbered, recursive=True, keep_state=True))
    got = {r.row_no: r.rsi14 for r in restarted.select("row_no", "rsi14").collect()}
    assert all(got[row] == 100 for row in range(499, 5000))
    for row in (199, 250, 299, 400, 450):
        assert got[row] == pytest.approx(rsi(prices[row - 199 : row + 1]), rel=1e-4)
    assert restarted.where(F.col("rsi14").isNull() & (F.col("row_no") > 13)).isEmpty()
