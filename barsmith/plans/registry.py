"""Registry jobs: model file versions, pointer resolution, hot-swap schedule and winner promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import registry as R
from barsmith.plans.logs import SCORE_AB_SQL, load_logs, score_ab
from barsmith.session import ensure_utc
from barsmith.sources.tables import table


def model_versions(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return R.file_versions(table(spark, root, "model_files"))


def promote_winner(spark: SparkSession, root: str) -> DataFrame:
    """The pair each symbol's A/B winner ran, ready to become the active pair."""
    return R.promotions(score_ab(spark, root), load_logs(spark, root), table(spark, root, "model_files"))


def append_promotions(promoted: DataFrame, registry_path: str) -> None:
    """Append the new active pairs, with their versions, to the registry table at ``registry_path``."""
    R.promotion_entries(promoted).write.mode("append").parquet(registry_path)


MODEL_VERSIONS_SQL = R.MODEL_VERSIONS_SQL
HOT_SWAP_SCHEDULE_SQL = R.HOT_SWAP_SCHEDULE_SQL
ACTIVE_MODELS_SQL = R.ACTIVE_MODELS_SQL

PROMOTE_WINNER_SQL = f"""
WITH sc AS ({SCORE_AB_SQL}), w AS (SELECT DISTINCT symbol, winner FROM sc),
r AS (
  SELECT d.symbol, w.winner, d.model_reg_ver, d.model_cls_ver,
         row_number() OVER (PARTITION BY d.symbol ORDER BY d.datetime DESC, d.log_path NULLS LAST,
                                                        d.model_reg_ver NULLS LAST) AS rn
  FROM decision_logs d JOIN w ON d.symbol = w.symbol AND d.tag = w.winner
), v AS (SELECT version, min(path) AS path FROM ({R.MODEL_VERSIONS_SQL}) GROUP BY version)
SELECT r.symbol, r.winner, r.model_reg_ver, r.model_cls_ver, vr.path AS model_reg_path, vc.path AS model_cls_path,
       'config/active_models.json' AS pointer
FROM r LEFT JOIN v vr ON vr.version = r.model_reg_ver LEFT JOIN v vc ON vc.version = r.model_cls_ver
WHERE rn = 1
"""
