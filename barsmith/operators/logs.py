"""Decision logs: merging, cleaning, signals, profiling and per-arm rows.

Logs are appended by several processes (replay, production, A/B arms); reruns
repeat lines, restarts re-log warm-up rows, equity is written as text that is
sometimes unreadable.  Every choice among competing rows here is an
aggregate (``min_by`` over an explicit priority), so duplicates combine
map-side and no key is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numbers import CLS_THRESHOLD, REG_THRESHOLD, lenient_double, meets, nan_to_null
from barsmith.schemas import DECISION_LOG_COLUMNS

LOG_COLUMNS = DECISION_LOG_COLUMNS + ["log_path"]
VALUE_COLUMNS = [c for c in LOG_COLUMNS if c not in ("symbol", "datetime")]
REPLAY = "REPLAY_FULL"
PROD = "PROD"


def _asc_nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def _tiebreak() -> list[Column]:
    """Deterministic order among rows that share their priority fields: NULLs (and NaN) last, column by column."""
    cols = ["pred_ret", "proba", "action", "open", "high", "low", "close", "volume", "model_reg_ver", "model_cls_ver"]
    return [x for c in cols for x in _asc_nulls_last(c)]


def arm_priority() -> Column:
    """What comes first among rows of one arm and minute."""
    return F.struct(F.col("log_path"), *_asc_nulls_last("equity"), *_tiebreak())


def arm_rows(logs: DataFrame) -> DataFrame:
    """One row per (symbol, tag, datetime): of rows sharing a minute, the one whose log path, then equity text, sorts first.

    Exact repeats collapse automatically (they are the same candidate).
    """
    rest = [c for c in LOG_COLUMNS if c not in ("symbol", "tag", "datetime")]
    out = logs.groupBy("symbol", "tag", "datetime").agg(F.min_by(F.struct(*rest), arm_priority()).alias("_r"))
    return out.select("symbol", "tag", "datetime", *[F.col("_r")[c].alias(c) for c in rest])


def clean_log_values(df: DataFrame) -> DataFrame:
    """Equity text to a number (NULL if unreadable or NaN), NaN scores to NULL, the action text ``None`` to NULL."""
    return df.withColumns(
        {
            "equity": lenient_double(F.col("equity")),
            "pred_ret": nan_to_null(F.col("pred_ret")),
            "proba": nan_to_null(F.col("proba")),
            "action": F.when(F.col("action") != "None", F.col("action")),
        }
    )


def merge_logs(logs: DataFrame, tags: tuple[str, ...] = (REPLAY, PROD)) -> DataFrame:
    """One cleaned row per (symbol, datetime) from the replay and production logs.

    Earlier tags in ``tags`` win; then the log path, the smaller equity text
    (NULL last) and the smaller prediction (NaN and NULL last).
    """
    prio_tag = F.when(F.col("tag") == tags[0], F.lit(0))
    for i, t in enumerate(tags[1:], start=1):
        prio_tag = prio_tag.when(F.col("tag") == t, F.lit(i))
    pr = F.col("pred_ret")
    prio = F.struct(
        prio_tag.otherwise(F.lit(len(tags))), F.col("log_path"), *_asc_nulls_last("equity"),
        (pr.isNull() | F.isnan(pr)), pr, *_tiebreak(),
    )
    rest = [c for c in LOG_COLUMNS if c not in ("symbol", "datetime")]
    picked = (
        logs.filter(F.col("tag").isin(*tags))
        .groupBy("symbol", "datetime")
        .agg(F.min_by(F.struct(*rest), prio).alias("_r"))
        .select("symbol", "datetime", *[F.col("_r")[c].alias(c) for c in rest])
    )
    return clean_log_values(picked).select(*LOG_COLUMNS)


def signals(logs: DataFrame, reg: float = REG_THRESHOLD, cls: float = CLS_THRESHOLD) -> DataFrame:
    """Threshold flags for every distinct log row; NULL and NaN scores never signal."""
    d = logs.distinct()
    sig_reg = meets(F.col("pred_ret"), reg)
    sig_cls = meets(F.col("proba"), cls)
    return d.select(
        "symbol", "tag", "datetime", "log_path",
        sig_reg.alias("sig_reg"), sig_cls.alias("sig_cls"), (sig_reg | sig_cls).alias("signal"),
    )


def usable_equity(text: Column) -> Column:
    return lenient_double(text)


def log_quality(logs: DataFrame) -> DataFrame:
    """Per (symbol, tag, log file): rows, distinct rows, warm-up rows, unreadable equity, buys, sells and time span.

    Rows are first grouped on all columns (NaN equals NaN), so the distinct
    count and every per-row metric come from one pass over the groups.
    """
    per_row = logs.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    pr = F.col("pred_ret")
    w = F.col("_n")
    return per_row.groupBy("symbol", "tag", "log_path").agg(
        F.sum(w).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.when(pr.isNull() | F.isnan(pr), w).otherwise(0)).cast("bigint").alias("n_warmup"),
        F.sum(F.when(usable_equity(F.col("equity")).isNull(), w).otherwise(0)).cast("bigint").alias("n_bad_equity"),
        F.sum(F.when(F.col("action") == "BUY", w).otherwise(0)).cast("bigint").alias("n_buy"),
        F.sum(F.when(F.col("action") == "SELL", w).otherwise(0)).cast("bigint").alias("n_sell"),
        F.min("datetime").alias("first_time"),
        F.max("datetime").alias("last_time"),
    )


# Reference SQL (DuckDB dialect) over the landed ``decision_logs`` table, used by tests.
ARM_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY symbol, tag, datetime
           ORDER BY log_path, equity NULLS LAST, pred_ret NULLS LAST, proba NULLS LAST, action NULLS LAST,
                    open NULLS LAST, high NULLS LAST, low NULLS LAST, close NULLS LAST, volume NULLS LAST,
                    model_reg_ver NULLS LAST, model_cls_ver NULLS LAST) AS rn
  FROM decision_logs
) WHERE rn = 1
"""

DECISION_LOG_UNION_SQL = """
WITH p AS (
  SELECT *, row_number() OVER (
           PARTITION BY symbol, datetime
           ORDER BY CASE tag WHEN 'REPLAY_FULL' THEN 0 ELSE 1 END, log_path, equity NULLS LAST,
                    CASE WHEN pred_ret IS NULL OR isnan(pred_ret) THEN 1 ELSE 0 END, pred_ret,
                    proba NULLS LAST, action NULLS LAST, open NULLS LAST, high NULLS LAST, low NULLS LAST,
                    close NULLS LAST, volume NULLS LAST, model_reg_ver NULLS LAST, model_cls_ver NULLS LAST) AS rn
  FROM decision_logs WHERE tag IN ('REPLAY_FULL', 'PROD')
)
SELECT symbol, timezone('UTC', datetime) AS datetime, open, high, low, close, volume,
       CASE WHEN isnan(pred_ret) THEN NULL ELSE pred_ret END AS pred_ret,
       CASE WHEN isnan(proba) THEN NULL ELSE proba END AS proba,
       CASE WHEN action <> 'None' THEN action END AS action,
       CASE WHEN isnan(TRY_CAST(trim(equity) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(equity) AS DOUBLE) END AS equity,
       tag, model_reg_ver, model_cls_ver, log_path
FROM p WHERE rn = 1
"""

LOGGED_SIGNALS_SQL = """
SELECT symbol, tag, timezone('UTC', datetime) AS datetime, log_path, sig_reg, sig_cls, sig_reg OR sig_cls AS signal
FROM (
  SELECT DISTINCT *,
         coalesce(CAST(pred_ret AS VARCHAR) <> 'nan' AND pred_ret >= 0.0003, false) AS sig_reg,
         coalesce(CAST(proba AS VARCHAR) <> 'nan' AND proba >= 0.55, false) AS sig_cls
  FROM decision_logs
)
"""

DECISION_LOG_QUALITY_SQL = """
SELECT symbol, tag, log_path, count(*) AS n_rows, count(DISTINCT CAST(d AS VARCHAR)) AS n_distinct,
       count(*) FILTER (WHERE pred_ret IS NULL OR isnan(pred_ret)) AS n_warmup,
       count(*) FILTER (WHERE TRY_CAST(trim(equity) AS DOUBLE) IS NULL OR isnan(TRY_CAST(trim(equity) AS DOUBLE))) AS n_bad_equity,
       count(*) FILTER (WHERE action = 'BUY') AS n_buy,
       count(*) FILTER (WHERE action = 'SELL') AS n_sell,
       timezone('UTC', min(datetime)) AS first_time, timezone('UTC', max(datetime)) AS last_time
FROM decision_logs d GROUP BY symbol, tag, log_path
"""
