"""Feedback jobs: label logged decisions, grow the training store and prepare retraining rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import indicators as ind
from barsmith.operators import logs as L
from barsmith.operators import store as St
from barsmith.operators.sequence import number_rows
from barsmith.plans.bars import _BARS, load_clean_bars
from barsmith.schemas import RETRAIN_FEATURES, RETURN_WINDOWS, ROLL_WINDOWS, STORE_COLUMNS, VOL_WINDOWS
from barsmith.session import ensure_utc
from barsmith.sources.tables import table

KEYS = ("symbol",)
MAX_ROWS = 200_000


class NoDecisionLogs(RuntimeError):
    """Raised when no replay or production log rows exist to label."""


def load_store(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return table(spark, root, "training_store")


def label_decisions(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    merged = L.merge_logs(table(spark, root, "decision_logs"))
    return St.label_decisions(merged, load_clean_bars(spark, root))


def _merged_or_stop(logs: DataFrame) -> DataFrame:
    sources = logs.filter(F.col("tag").isin(L.REPLAY, L.PROD))
    if sources.limit(1).count() == 0:
        raise NoDecisionLogs("no replay or production decision-log rows to label; the store is left unchanged")
    return L.merge_logs(logs)


def label_and_append(spark: SparkSession, root: str) -> DataFrame:
    """The training store after adding newly labelled decisions (stored rows win)."""
    ensure_utc(spark)
    merged = _merged_or_stop(table(spark, root, "decision_logs"))
    labelled = St.label_decisions(merged, load_clean_bars(spark, root))
    return St.append_new(load_store(spark, root), labelled)


def update_store(spark: SparkSession, logs: DataFrame, bars: DataFrame, store_path: str) -> dict[str, int]:
    """Label the logs, append only keys absent from the store at ``store_path`` (partitioned by date) and report counts.

    A missing store counts as empty.  Running it again on the same inputs
    appends nothing.
    """
    ensure_utc(spark)
    merged = _merged_or_stop(logs)
    labelled = St.label_decisions(merged, bars)
    try:
        store = spark.read.parquet(store_path).select(*STORE_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        store = spark.createDataFrame([], labelled.select(*STORE_COLUMNS).schema)
    fresh = St.new_rows(store, labelled)
    report = {
        "loaded": logs.filter(F.col("tag").isin(L.REPLAY, L.PROD)).count(),
        "unique": merged.count(),
        "labelled": labelled.count(),
    }
    fresh.withColumn("date", F.to_date("datetime")).write.mode("append").partitionBy("date").parquet(store_path)
    report["stored"] = spark.read.parquet(store_path).count()
    return report


def store_latest_rows(spark: SparkSession, root: str, n: int = MAX_ROWS) -> DataFrame:
    return St.latest_rows(load_store(spark, root), n).select("symbol", "datetime", "close", "ret_h", "row_from_end")


def retrain_rows(store: DataFrame, n: int = MAX_ROWS) -> DataFrame:
    """The 32 retraining features and ``ret_h`` over each symbol's newest ``n`` stored rows, complete rows only.

    Stored rows are taken as consecutive bars in time order; older rows never
    influence a value.
    """
    kept = St.latest_rows(store.select("symbol", "datetime", "open", "high", "low", "close", "volume", "ret_h"), n)
    numbered = number_rows(kept.drop("row_from_end"), KEYS, ["datetime"])
    feats = ind.bar_indicators(
        numbered, KEYS, returns=RETURN_WINDOWS, vols=VOL_WINDOWS, means=ROLL_WINDOWS, extremes=ROLL_WINDOWS, vwap=True
    )
    cols = RETRAIN_FEATURES + ["ret_h"]
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return feats.filter(complete).select("symbol", "datetime", *cols)


def retrain_features(spark: SparkSession, root: str, n: int = MAX_ROWS) -> DataFrame:
    return retrain_rows(load_store(spark, root), n)


def walk_forward_folds(spark: SparkSession, root: str) -> DataFrame:
    return St.walk_forward_layout(retrain_features(spark, root))


def logged_prediction_error(spark: SparkSession, root: str) -> DataFrame:
    return St.prediction_error(load_store(spark, root))


# Reference SQL (DuckDB dialect) over the landed tables, used by tests.
LABEL_DECISIONS_SQL = f"""{_BARS}, u AS ({L.DECISION_LOG_UNION_SQL}), o AS (
  SELECT symbol, datetime, close AS close_now, lead(close, 60) OVER (PARTITION BY symbol ORDER BY datetime) AS close_future
  FROM bars
)
SELECT u.*, o.close_now, o.close_future, o.close_future / nullif(o.close_now, 0) - 1 AS ret_h
FROM u LEFT JOIN o USING (symbol, datetime)
WHERE o.close_future / nullif(o.close_now, 0) - 1 IS NOT NULL
"""

LABEL_AND_APPEND_SQL = f"""WITH l AS ({LABEL_DECISIONS_SQL})
SELECT symbol, timezone('UTC', datetime) AS datetime, open, high, low, close, volume, pred_ret, proba, action, equity, tag,
       model_reg_ver, model_cls_ver, close_now, close_future, ret_h FROM training_store
UNION ALL
SELECT symbol, datetime, open, high, low, close, volume, pred_ret, proba, action, equity, tag,
       model_reg_ver, model_cls_ver, close_now, close_future, ret_h
FROM l WHERE NOT EXISTS (
  SELECT 1 FROM training_store s WHERE s.symbol = l.symbol AND timezone('UTC', s.datetime) = l.datetime)
"""

STORE_LATEST_ROWS_SQL = """
SELECT * FROM (
  SELECT symbol, timezone('UTC', datetime) AS datetime, close, ret_h,
         row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) AS row_from_end
  FROM training_store
) WHERE row_from_end <= 200000
"""

LOGGED_PREDICTION_ERROR_SQL = """
SELECT symbol, tag, model_reg_ver, count(*) AS n, avg((pred_ret - ret_h) ^ 2) AS mse,
       avg(pred_ret) AS mean_pred, avg(ret_h) AS mean_ret
FROM training_store
WHERE CAST(pred_ret AS VARCHAR) <> 'nan' AND CAST(ret_h AS VARCHAR) <> 'nan'
GROUP BY ALL
"""
