"""Training store: labelled decisions, insert-only merge and retraining windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numbers import nan_to_null
from barsmith.operators.indicators import HORIZON, simple_return
from barsmith.operators.sequence import halo_windows, number_rows
from barsmith.schemas import STORE_COLUMNS

KEYS = ("symbol",)
STORE_KEY = ["symbol", "datetime"]


def outcomes(bars: DataFrame, h: int = HORIZON) -> DataFrame:
    """Per clean bar: its close and the close ``h`` rows later (rows, not minutes)."""
    numbered = number_rows(bars.select("symbol", "datetime", "close"), KEYS, ["datetime"])

    def build(d, w):
        return d.withColumn("close_future", F.lead("close", h).over(w))

    out = halo_windows(numbered, KEYS, build, fwd=h, keep_block=False)
    return out.select("symbol", "datetime", F.col("close").alias("close_now"), "close_future")


def label_decisions(merged: DataFrame, bars: DataFrame, h: int = HORIZON) -> DataFrame:
    """Merged log rows with ``close_now``, ``close_future`` and ``ret_h``; rows without a known outcome are dropped."""
    out = merged.join(outcomes(bars, h), STORE_KEY, "left")
    out = out.withColumn("ret_h", simple_return(F.col("close_future"), F.col("close_now")))
    return out.filter(F.col("ret_h").isNotNull())


def new_rows(store: DataFrame, labelled: DataFrame) -> DataFrame:
    """Labelled rows whose (symbol, datetime) is not in the store yet, with the store's columns."""
    fresh = labelled.join(store.select(*STORE_KEY), STORE_KEY, "left_anti")
    return fresh.select(*[F.col(c).cast(store.schema[c].dataType) for c in STORE_COLUMNS])


def append_new(store: DataFrame, labelled: DataFrame) -> DataFrame:
    """The store after an insert-only merge: stored rows are kept unchanged and always win."""
    return store.select(*STORE_COLUMNS).unionByName(new_rows(store, labelled))


def latest_rows(store: DataFrame, n: int = 200_000) -> DataFrame:
    """The ``n`` newest rows of each symbol, with ``row_from_end`` (1 for the newest)."""
    numbered = number_rows(store, KEYS, ["datetime"], out="_rev", descending=True)
    return numbered.withColumn("row_from_end", F.col("_rev") + 1).filter(F.col("row_from_end") <= n).drop("_rev")


def prediction_error(store: DataFrame) -> DataFrame:
    """Squared error of logged return predictions against realised returns, per (symbol, tag, model version)."""
    p = nan_to_null(F.col("pred_ret"))
    r = nan_to_null(F.col("ret_h"))
    scored = store.select("symbol", "tag", "model_reg_ver", p.alias("p"), r.alias("r")).filter(
        F.col("p").isNotNull() & F.col("r").isNotNull()
    )
    return scored.groupBy("symbol", "tag", "model_reg_ver").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("p") - F.col("r")) ** 2).alias("mse"),
        F.avg("p").alias("mean_pred"),
        F.avg("r").alias("mean_ret"),
    )


def walk_forward_layout(rows: DataFrame, splits: int = 3) -> DataFrame:
    """Expanding folds per symbol: with ``m = n // (splits+1)``, fold k tests the m rows from ``n - (splits+1-k)*m`` and trains on all before."""
    numbered = number_rows(rows.select("symbol", "datetime"), KEYS, ["datetime"])
    counts = rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
    q = splits + 1
    folds = (
        counts.withColumn("m", F.floor(F.col("n") / q))
        .filter(F.col("m") > 0)
        .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(splits))))
        .withColumn("test_lo", F.col("n") - (q - F.col("fold")) * F.col("m"))
        .withColumn("test_hi", F.col("n") - (q - 1 - F.col("fold")) * F.col("m") - 1)
    )
    roles = folds.select(
        "symbol", "fold", "test_lo", "test_hi",
        F.explode(
            F.array(
                F.struct(F.lit("train_end").alias("role"), (F.col("test_lo") - 1).alias("row_no")),
                F.struct(F.lit("test_start").alias("role"), F.col("test_lo").alias("row_no")),
                F.struct(F.lit("test_end").alias("role"), F.col("test_hi").alias("row_no")),
            )
        ).alias("_p"),
    ).select("symbol", "fold", "test_lo", "test_hi", "_p.role", "_p.row_no")
    hit = roles.join(numbered, ["symbol", "row_no"], "left")
    out = hit.groupBy("symbol", "fold", "test_lo", "test_hi").agg(
        *[F.max(F.when(F.col("role") == r, F.col("datetime"))).alias(r) for r in ("train_end", "test_start", "test_end")]
    )
    return out.select(
        "symbol",
        F.col("fold").cast("int").alias("fold"),
        F.col("test_lo").cast("bigint").alias("n_train"),
        (F.col("test_hi") - F.col("test_lo") + 1).cast("bigint").alias("n_test"),
        "train_end", "test_start", "test_end",
    )
