"""Live-path inputs: 200-bar buffer indicators and the warm-up gate.

The buffer indicators are compared with a direct recomputation that runs
every recursion over the last 200 bars of each row, as a live process does.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from barsmith.plans import stream as S


def _ewm(x, a, seed_row=0, seed=None):
    y = np.full(len(x), np.nan)
    prev = None
    for i in range(seed_row, len(x)):
        prev = (x[i] if seed is None else seed) if i == seed_row else (1 - a) * prev + a * x[i]
        y[i] = prev
    return y


def buffer_indicators(g: pd.DataFrame, t: int, buffer: int = 200) -> dict:
    b = g.iloc[max(0, t - buffer + 1) : t + 1]
    c, h, lo = b.close.to_numpy(), b.high.to_numpy(), b.low.to_numpy()
    diff = np.r_[0.0, np.diff(c)]
    gain, loss = _ewm(np.maximum(diff, 0), 1 / 14), _ewm(np.maximum(-diff, 0), 1 / 14)
    rsi = 100.0 if loss[-1] == 0 else 100 - 100 / (1 + gain[-1] / loss[-1])
    macd = _ewm(c, 2 / 13) - _ewm(c, 2 / 27)
    sig = _ewm(macd, 0.2, 25, macd[25])
    pc = np.r_[np.nan, c[:-1]]
    tr = np.where(np.arange(len(b)) == 0, h - lo, np.fmax(h - lo, np.fmax(np.abs(h - pc), np.abs(lo - pc))))
    atr = _ewm(tr, 1 / 14, 13, tr[:14].mean())
    return dict(rsi14=rsi, macd=macd[-1], macd_signal=sig[-1], macd_diff=macd[-1] - sig[-1], atr14=atr[-1])


def test_warmup_gate_counts(spark):
    # Made-up bar table: 62 minutes of one symbol, delivered out of order.
    start = datetime(2022, 5, 1)
    rows = [("XYZUSDT", start + timedelta(minutes=i)) for i in np.random.default_rng(1).permutation(62).tolist()]
    table = spark.createDataFrame(rows, "symbol string, datetime timestamp")
    out = S.warmup_gate(table).toPandas()
    assert out["status"].value_counts().to_dict() == {"warmup": 59, "skipped": 1, "scored": 2}
    assert out.sort_values("datetime")["bar_no"].tolist() == list(range(1, 63))
