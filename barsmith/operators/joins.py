"""Side series and coarser bars attached to one-minute bars.

All attachments are as-of lookups per symbol, executed by
:func:`barsmith.operators.sequence.asof_join` (union plus bucketed forward
fill) rather than a range join.  Exact-match variants first restrict the
right side to rows whose time has a bar of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.timefns import as_utc
from barsmith.operators.resample import RULE_SECONDS
from barsmith.operators.sequence import asof_join

KEYS = ("symbol",)
TIMEFRAMES = (("5min", "5T"), ("15min", "15T"))


def stitch_side_series(extracts: DataFrame) -> DataFrame:
    """One daily side value per (symbol, date) from overlapping extracts.

    The extract with the largest ``chunk_id`` wins, then the largest score;
    scores are not rescaled across extracts.  Dates become UTC instants with
    the same wall-clock value.
    """
    pick = F.max_by(F.struct("score", "chunk_id"), F.struct("chunk_id", "score"))
    out = extracts.groupBy("symbol", "date").agg(pick.alias("_w"))
    return out.select(
        "symbol",
        as_utc(F.col("date")).alias("date"),
        F.col("_w.score").cast("double").alias("trends_score"),
        F.col("_w.chunk_id").alias("chunk_id"),
    )


def side_asof(side: DataFrame, out: str = "trends_score") -> tuple[DataFrame, str, dict[str, str], str]:
    """As-of spec: the latest side row at or before the bar; its NULL value stays NULL (filled with 0 later)."""
    return side, "date", {out: "trends_score"}, "side"


def side_exact(side: DataFrame, bars: DataFrame, out: str = "trends_score") -> tuple[DataFrame, str, dict[str, str], str]:
    """As-of spec over side rows that land exactly on a bar and carry a value: exact join, then forward fill."""
    matched = side.filter(F.col("trends_score").isNotNull()).join(
        bars.select("symbol", F.col("datetime").alias("date")), ["symbol", "date"], "left_semi"
    )
    return matched, "date", {out: "trends_score"}, "side"


def _tf_cols(suffix: str) -> dict[str, str]:
    return {f"open_{suffix}": "open", f"high_{suffix}": "high", f"low_{suffix}": "low", f"close_{suffix}": "close", f"vol_{suffix}": "volume"}


def timeframe_specs(resampled: DataFrame, bars: DataFrame, mode: str = "causal") -> list[tuple[DataFrame, str, dict[str, str], str]]:
    """As-of specs attaching 5- and 15-minute buckets.

    ``causal``: the latest bucket whose end is at or before the bar's end, so
    no later minute leaks in.  ``as_written``: a bucket attaches at its start
    minute (only if that minute has a bar) and carries forward.
    """
    specs = []
    for rule, suffix in TIMEFRAMES:
        r = resampled.filter(F.col("rule") == rule)
        if mode == "causal":
            s = RULE_SECONDS[rule]
            r = r.withColumn("_avail", F.col("datetime") + F.expr(f"INTERVAL {s - 60} SECONDS"))
        else:
            r = r.join(bars.select("symbol", "datetime"), ["symbol", "datetime"], "left_semi").withColumn("_avail", F.col("datetime"))
        specs.append((r, "_avail", _tf_cols(suffix), f"tf{suffix}"))
    return specs


def attach(bars: DataFrame, specs: Sequence[tuple[DataFrame, str, dict[str, str], str]], keys: Sequence[str] = KEYS) -> DataFrame:
    return asof_join(bars, keys, "datetime", specs)


def timeframe_columns() -> list[str]:
    return [c for _, suf in TIMEFRAMES for c in _tf_cols(suf)]
