"""Coarser bars from one-minute bars.

Buckets are ``[start, start + rule)`` aligned to whole multiples of the rule
since 1970-01-01 UTC and labelled by their start.  The finest rule is
aggregated from the bars (partial aggregation map-side, shuffle on
``(symbol, bucket)``); coarser rules that are whole multiples of it are
rolled up from the finer buckets, which are far smaller than the bars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.timefns import floor_to

RULE_SECONDS = {"1min": 60, "5min": 300, "15min": 900, "30min": 1800, "1h": 3600, "4h": 14400, "1d": 86400}

RESAMPLED = ["symbol", "rule", "datetime", "open", "high", "low", "close", "volume", "n_bars"]


def _rollup(src: DataFrame, keys: Sequence[str], seconds: int, rule: str, count_col: str | None) -> DataFrame:
    start = floor_to(F.col("datetime"), seconds)
    n = F.sum(count_col) if count_col else F.count(F.lit(1))
    return (
        src.withColumn("_start", start)
        .groupBy(*keys, "_start")
        .agg(
            F.min_by("open", "datetime").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "datetime").alias("close"),
            F.sum("volume").alias("volume"),
            n.cast("bigint").alias("n_bars"),
        )
        .withColumnRenamed("_start", "datetime")
        .withColumn("rule", F.lit(rule))
    )


def resample_ohlcv(bars: DataFrame, rules: Sequence[str] = ("5min", "15min", "1h"), keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Non-empty buckets for every rule: first open, max high, min low, last close, summed volume and bar count."""
    ordered = sorted(rules, key=lambda r: RULE_SECONDS[r])
    base_rule = ordered[0]
    base_s = RULE_SECONDS[base_rule]
    base = _rollup(bars, keys, base_s, base_rule, None)
    outs = [base]
    for r in ordered[1:]:
        s = RULE_SECONDS[r]
        if s % base_s == 0:
            outs.append(_rollup(base.drop("rule"), keys, s, r, "n_bars"))
        else:
            outs.append(_rollup(bars, keys, s, r, None))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out.select(*keys, *RESAMPLED[1:])


def resample_dense(bars: DataFrame, rules: Sequence[str] = ("5min", "15min"), keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Every bucket from a key's first bar to its last, empty ones with NULL prices, volume 0 and ``n_bars`` 0.

    The calendar is generated per (key, UTC day) first and only then per
    bucket, so a long history is spread over many tasks.
    """
    dense = resample_ohlcv(bars, rules, keys)
    span = bars.groupBy(*keys).agg(F.min("datetime").alias("_lo"), F.max("datetime").alias("_hi"))
    grids = []
    for r in rules:
        s = RULE_SECONDS[r]
        first = floor_to(F.col("_lo"), s)
        last = floor_to(F.col("_hi"), s)
        days = span.select(
            *keys,
            F.lit(r).alias("rule"),
            first.alias("_first"),
            last.alias("_last"),
            F.explode(F.sequence(F.date_trunc("day", first), F.date_trunc("day", last), F.expr("INTERVAL 1 DAY"))).alias("_day"),
        ).repartition(*keys, "_day")
        lo = F.greatest(F.col("_first"), F.col("_day"))
        hi = F.least(F.col("_last"), F.col("_day") + F.expr("INTERVAL 1 DAY") - F.expr(f"INTERVAL {s} SECONDS"))
        step = F.expr(f"INTERVAL {s} SECONDS")
        grid = days.select(*keys, "rule", F.explode(F.sequence(floor_to(lo, s), hi, step)).alias("datetime"))
        grids.append(grid)
    grid = grids[0]
    for g in grids[1:]:
        grid = grid.unionByName(g)
    out = grid.join(dense, [*keys, "rule", "datetime"], "left")
    return out.select(
        *keys, "rule", "datetime", "open", "high", "low", "close",
        F.coalesce("volume", F.lit(0.0)).alias("volume"),
        F.coalesce("n_bars", F.lit(0)).cast("bigint").alias("n_bars"),
    )
