"""Numeric cleaning, signal thresholds and fill prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default buy thresholds: predicted 60-minute return and class-1 probability.
REG_THRESHOLD = 0.0003
CLS_THRESHOLD = 0.55

#: Trading costs per side: exchange fee and slippage.
FEE = 0.0003
SLIPPAGE = 0.0005


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def lenient_double(text: Column) -> Column:
    """Number denoted by trimmed text; NULL for NULL, non-numbers and NaN."""
    return nan_to_null(F.trim(text).try_cast("double"))


def meets(score: Column, threshold: float) -> Column:
    """``score >= threshold``; NULL and NaN never meet it (Spark orders NaN above every number)."""
    return F.coalesce(F.when(~F.isnan(score), score >= F.lit(threshold)), F.lit(False))


def either_signal(pred_ret: Column, proba: Column, reg: float = REG_THRESHOLD, cls: float = CLS_THRESHOLD) -> Column:
    return meets(pred_ret, reg) | meets(proba, cls)


def buy_price(px: Column, fee: float = FEE, slip: float = SLIPPAGE) -> Column:
    return px * F.lit(1.0 + fee + slip)


def sell_price(px: Column, fee: float = FEE, slip: float = SLIPPAGE) -> Column:
    return px * F.lit(1.0 - fee - slip)
