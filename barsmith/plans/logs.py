"""Jobs over the landed decision logs: merged log, signals, profiles, drawdowns and scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import logs as L
from barsmith.operators import scorecard as S
from barsmith.session import ensure_utc
from barsmith.sources.tables import table


def load_logs(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return table(spark, root, "decision_logs")


def load_arm_rows(spark: SparkSession, root: str) -> DataFrame:
    return L.arm_rows(load_logs(spark, root))


def decision_log_union(spark: SparkSession, root: str) -> DataFrame:
    return L.merge_logs(load_logs(spark, root))


def logged_signals(spark: SparkSession, root: str) -> DataFrame:
    return L.signals(load_logs(spark, root))


def decision_log_quality(spark: SparkSession, root: str) -> DataFrame:
    return L.log_quality(load_logs(spark, root))


def equity_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return S.equity_drawdown(load_arm_rows(spark, root)).select("symbol", "tag", "datetime", "equity", "peak", "drawdown")


def log_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return S.arm_metrics(load_arm_rows(spark, root))


def score_ab(spark: SparkSession, root: str) -> DataFrame:
    return S.compare_arms(load_arm_rows(spark, root)).select(
        "symbol", "tag", "final", "mdd", "sharpe", "trades", "n_rows", "winner"
    )


# Reference SQL (DuckDB dialect) over the landed ``decision_logs`` table, used by tests.
DECISION_LOG_UNION_SQL = L.DECISION_LOG_UNION_SQL
LOGGED_SIGNALS_SQL = L.LOGGED_SIGNALS_SQL
DECISION_LOG_QUALITY_SQL = L.DECISION_LOG_QUALITY_SQL

EQUITY_DRAWDOWN_SQL = f"""
WITH arms AS ({L.ARM_ROWS_SQL}),
u AS (
  SELECT symbol, tag, datetime, TRY_CAST(trim(equity) AS DOUBLE) AS equity FROM arms
  WHERE TRY_CAST(trim(equity) AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(trim(equity) AS DOUBLE))
), p AS (
  SELECT *, max(equity) OVER (PARTITION BY symbol, tag ORDER BY datetime ROWS UNBOUNDED PRECEDING) AS peak FROM u
)
SELECT symbol, tag, timezone('UTC', datetime) AS datetime, equity, peak, (peak - equity) / nullif(peak, 0) AS drawdown FROM p
"""

LOG_SCORECARD_SQL = S._metrics_sql(L.ARM_ROWS_SQL)

SCORE_AB_SQL = f"""
WITH m AS ({S._metrics_sql(L.ARM_ROWS_SQL.replace("FROM decision_logs", "FROM decision_logs WHERE tag IN ('A', 'B')"))}),
g AS (SELECT DISTINCT symbol, unnest(['A', 'B']) AS tag FROM decision_logs WHERE tag IN ('A', 'B')),
s AS (
  SELECT g.symbol, g.tag, coalesce(final, 1.0) AS final, coalesce(mdd, 1.0) AS mdd, coalesce(sharpe, 0.0) AS sharpe,
         coalesce(trades, 0) AS trades, coalesce(n_rows, 0) AS n_rows
  FROM g LEFT JOIN m USING (symbol, tag)
)
SELECT s.*, CASE WHEN max(final) FILTER (WHERE tag = 'A') OVER (PARTITION BY symbol)
                      > max(final) FILTER (WHERE tag = 'B') OVER (PARTITION BY symbol) THEN 'A' ELSE 'B' END AS winner
FROM s
"""
