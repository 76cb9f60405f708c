"""Model registry: file lineage versions, active-model pointers, hot swaps and promotion.

A model file's version is its file name, ``#`` and the first 8 hex digits of
the SHA-256 of its bytes; decision logs carry it so every decision can be
traced to the exact model that made it.  Pointer files name the active model
pair of a process; every write of one is kept, so the pair in force at any
time and every swap can be derived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_POINTER = "config/active_models.json"


def version_of(path: Column, content: Column) -> Column:
    """File name, ``#``, first 8 lower-case hex digits of the content's SHA-256."""
    return F.concat(F.substring_index(path, "/", -1), F.lit("#"), F.substring(F.sha2(content, 256), 1, 8))


def file_versions(files: DataFrame) -> DataFrame:
    """Version of every model or manifest file, and the feature count of manifests (JSON lists)."""
    is_manifest = F.col("path").endswith(".json")
    n_features = F.when(is_manifest, F.json_array_length(F.col("content").cast("string"))).cast("int")
    return files.select(
        "path",
        version_of(F.col("path"), F.col("content")).alias("version"),
        "modified_at",
        "length",
        is_manifest.alias("is_manifest"),
        n_features.alias("n_features"),
    )


def promotions(scorecard: DataFrame, logs: DataFrame, files: DataFrame, pointer: str = DEFAULT_POINTER) -> DataFrame:
    """The model pair each symbol's winning arm actually ran, resolved to file paths; winners without log rows are refused.

    The pair comes from the winner's latest log row (ties: log path, then
    regressor version).  A version maps to the smallest path whose content
    has that version.
    """
    winners = scorecard.select("symbol", "winner").distinct()
    ran = logs.join(winners, (logs.symbol == winners.symbol) & (logs.tag == winners.winner), "inner").select(
        logs.symbol, "winner", "datetime", "log_path", "model_reg_ver", "model_cls_ver"
    )
    latest_first = F.struct(
        -F.unix_micros("datetime"),
        F.col("log_path").isNull(), F.col("log_path"),
        F.col("model_reg_ver").isNull(), F.col("model_reg_ver"),
    )
    last = ran.groupBy("symbol", "winner").agg(
        F.min_by(F.struct("model_reg_ver", "model_cls_ver"), latest_first).alias("_p")
    ).select("symbol", "winner", "_p.model_reg_ver", "_p.model_cls_ver")
    paths = file_versions(files).groupBy("version").agg(F.min("path").alias("path"))
    out = last.join(
        paths.withColumnRenamed("version", "model_reg_ver").withColumnRenamed("path", "model_reg_path"), "model_reg_ver", "left"
    ).join(paths.withColumnRenamed("version", "model_cls_ver").withColumnRenamed("path", "model_cls_path"), "model_cls_ver", "left")
    return out.select(
        "symbol", "winner", "model_reg_ver", "model_cls_ver", "model_reg_path", "model_cls_path", F.lit(pointer).alias("pointer")
    )


def promotion_entries(promoted: DataFrame) -> DataFrame:
    """Registry rows appended on promotion: the pointer body and the versions it names."""
    body = F.to_json(F.struct(F.col("model_reg_path").alias("model_reg"), F.col("model_cls_path").alias("model_cls")))
    return promoted.select(
        "symbol", "pointer", body.alias("body"), "model_reg_ver", "model_cls_ver", F.current_timestamp().alias("promoted_at")
    )


# Reference SQL (DuckDB dialect) over the landed tables, used by tests.
MODEL_VERSIONS_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') || '#' || substr(sha256(content), 1, 8) AS version,
       timezone('UTC', modified_at) AS modified_at, length,
       ends_with(path, '.json') AS is_manifest,
       CASE WHEN ends_with(path, '.json') THEN CAST(json_array_length(
              CASE WHEN json_valid(decode(content)) AND json_type(decode(content)) = 'ARRAY' THEN decode(content) END
            ) AS INTEGER) END AS n_features
FROM model_files
"""

_PARSED = """
SELECT pointer, write_id, timezone('UTC', written_at) AS written_at,
       CASE WHEN json_type(b, '$.model_reg') = 'VARCHAR' THEN json_extract_string(b, '$.model_reg') END AS model_reg,
       CASE WHEN json_type(b, '$.model_cls') = 'VARCHAR' THEN json_extract_string(b, '$.model_cls') END AS model_cls
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM pointer_writes)
"""

HOT_SWAP_SCHEDULE_SQL = f"""
WITH p AS ({_PARSED}), a AS (
  SELECT *, coalesce(length(model_reg) > 0 AND length(model_cls) > 0, false) AS accepted FROM p
), h AS (
  SELECT *, last_value(CASE WHEN accepted THEN model_reg || chr(0) || model_cls END IGNORE NULLS)
              OVER (PARTITION BY pointer ORDER BY written_at, write_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM a
)
SELECT pointer, write_id, written_at, model_reg, model_cls, accepted,
       accepted AND (prev IS NULL OR prev <> model_reg || chr(0) || model_cls) AS swap
FROM h
"""

ACTIVE_MODELS_SQL = f"""
WITH p AS ({_PARSED}), a AS (
  SELECT * FROM p WHERE coalesce(length(model_reg) > 0 AND length(model_cls) > 0, false)
), l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pointer ORDER BY written_at DESC, write_id DESC) AS rn FROM a) WHERE rn = 1
), v AS ({MODEL_VERSIONS_SQL})
SELECT l.pointer, l.write_id, l.written_at, l.model_reg, l.model_cls, vr.version AS reg_version, vc.version AS cls_version,
       vr.version IS NOT NULL AND vc.version IS NOT NULL AS complete
FROM l LEFT JOIN v vr ON vr.path = l.model_reg LEFT JOIN v vc ON vc.path = l.model_cls
"""
