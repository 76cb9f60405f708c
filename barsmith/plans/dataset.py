"""Feature and label datasets built from clean bars and the side series.

``causal`` (the default) computes every feature only from bars at or before
its row: timeframes attach when their bucket has ended, the side series is
joined as of the bar's time and the barrier window covers the next 60 rows.
``as_written`` reproduces the historical datasets: timeframes attach from a
bucket's first minute, the side series only on exact time matches, and the
barrier window is shifted back to mostly past rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import indicators as ind
from barsmith.operators import joins as J
from barsmith.operators.resample import resample_ohlcv
from barsmith.operators.sequence import number_rows
from barsmith.plans.bars import _BARS, KEYS, RESAMPLE_BARS_SQL, load_clean_bars
from barsmith.schemas import FEATURES, RETURN_WINDOWS, VOL_WINDOWS
from barsmith.session import ensure_utc, materialize
from barsmith.sources.tables import table

BAR_KEY = ["symbol", "datetime"]
LABELS = ["ret_h", "y_tp_sl"]
DATASET_COLUMNS = BAR_KEY + FEATURES + LABELS


def load_side(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return J.stitch_side_series(table(spark, root, "interest_extracts"))


def stitch_interest_series(spark: SparkSession, root: str) -> DataFrame:
    return load_side(spark, root)


def _with_side(bars: DataFrame, side: DataFrame, exact: bool) -> DataFrame:
    spec = J.side_exact(side, bars) if exact else J.side_asof(side)
    out = J.attach(bars, [spec])
    return out.withColumn("trends_score", F.coalesce("trends_score", F.lit(0.0)))


def interest_asof(spark: SparkSession, root: str) -> DataFrame:
    bars = load_clean_bars(spark, root).select(*BAR_KEY)
    return _with_side(bars, load_side(spark, root), exact=False).select(*BAR_KEY, "trends_score")


def interest_exact_ffill(spark: SparkSession, root: str) -> DataFrame:
    bars = load_clean_bars(spark, root).select(*BAR_KEY)
    return _with_side(bars, load_side(spark, root), exact=True).select(*BAR_KEY, "trends_score")


def _timeframes(spark: SparkSession, root: str, mode: str) -> DataFrame:
    bars = load_clean_bars(spark, root)
    rs = resample_ohlcv(bars, ("5min", "15min"))
    out = J.attach(bars.select(*BAR_KEY), J.timeframe_specs(rs, bars, mode))
    return out.select(*BAR_KEY, *J.timeframe_columns())


def attach_timeframes(spark: SparkSession, root: str) -> DataFrame:
    return _timeframes(spark, root, "causal")


def attach_timeframes_as_written(spark: SparkSession, root: str) -> DataFrame:
    return _timeframes(spark, root, "as_written")


def feature_frame(bars: DataFrame, side: DataFrame, mode: str = "causal", labels: bool = True, horizon: int = ind.HORIZON) -> DataFrame:
    """All 33 features (and optionally both labels) for every bar, before incomplete rows are dropped."""
    bars = materialize(bars)
    resampled = resample_ohlcv(bars, ("5min", "15min"))
    specs = J.timeframe_specs(resampled, bars, mode)
    specs.append(J.side_exact(side, bars) if mode == "as_written" else J.side_asof(side))
    attached = J.attach(bars, specs).withColumn("trends_score", F.coalesce("trends_score", F.lit(0.0)))
    numbered = materialize(number_rows(attached, KEYS, ["datetime"]))
    feats = ind.bar_indicators(
        numbered, KEYS, returns=RETURN_WINDOWS, vols=VOL_WINDOWS,
        forward=horizon if labels else None,
        barrier=(horizon, mode) if labels else None,
        vwap=True,
    )
    cols = BAR_KEY + FEATURES + (LABELS if labels else [])
    return feats.select(*cols)


def dataset(bars: DataFrame, side: DataFrame, mode: str = "causal") -> DataFrame:
    """Complete rows only: every feature and both labels non-NULL."""
    frame = feature_frame(bars, side, mode)
    return frame.na.drop(how="any", subset=FEATURES + LABELS)


def build_dataset(spark: SparkSession, root: str) -> DataFrame:
    return dataset(load_clean_bars(spark, root), load_side(spark, root), "causal")


def build_dataset_as_written(spark: SparkSession, root: str) -> DataFrame:
    return dataset(load_clean_bars(spark, root), load_side(spark, root), "as_written")


def latest_feature_row(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's newest bar with its causal features, kept even when some are NULL."""
    frame = feature_frame(load_clean_bars(spark, root), load_side(spark, root), "causal", labels=False)
    newest = frame.groupBy("symbol").agg(F.max_by(F.struct(*[c for c in frame.columns if c != "symbol"]), "datetime").alias("_r"))
    return newest.select("symbol", *[F.col("_r")[c].alias(c) for c in frame.columns if c != "symbol"])


def with_split(ds: DataFrame, valid: float = 0.2, gap: int = 0) -> DataFrame:
    """Number each symbol's rows by time; the last ``floor(n*valid)`` are ``valid``, the ``gap`` before them ``gap``, the rest ``train``."""
    numbered = number_rows(ds, KEYS, ["datetime"])
    counts = ds.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_n"))
    out = numbered.join(counts, list(KEYS))
    n_valid = F.floor(F.col("_n") * F.lit(valid))
    split = (
        F.when(F.col("row_no") >= F.col("_n") - n_valid, F.lit("valid"))
        .when(F.col("row_no") >= F.col("_n") - n_valid - F.lit(gap), F.lit("gap"))
        .otherwise(F.lit("train"))
    )
    return out.withColumn("split", split).drop("_n")


def time_split(spark: SparkSession, root: str, valid: float = 0.2, gap: int = 0) -> DataFrame:
    return with_split(build_dataset(spark, root), valid, gap).select(*BAR_KEY, "row_no", "split")


def positive_weight(split_ds: DataFrame) -> DataFrame:
    """Per symbol, barrier-label classes among training rows and ``n_neg / max(n_pos, 1)``."""
    train = split_ds.filter(F.col("split") == "train")
    out = train.groupBy(*KEYS).agg(
        F.count_if(F.col("y_tp_sl") == 1).alias("n_pos"),
        F.count_if(F.col("y_tp_sl") == 0).alias("n_neg"),
    )
    return out.withColumn("pos_weight", F.col("n_neg").cast("double") / F.greatest(F.col("n_pos"), F.lit(1)).cast("double"))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return positive_weight(with_split(build_dataset(spark, root))).select("symbol", "n_pos", "n_neg", "pos_weight")


# Reference SQL (DuckDB dialect) over the landed tables, used by tests.

STITCH_INTEREST_SERIES_SQL = """
SELECT symbol, date, score AS trends_score, chunk_id FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY chunk_id DESC, score DESC NULLS LAST) AS rn
  FROM interest_extracts
) WHERE rn = 1
"""

INTEREST_ASOF_SQL = f"""{_BARS}, side AS ({STITCH_INTEREST_SERIES_SQL})
SELECT b.symbol, b.datetime, coalesce(s.trends_score, 0) AS trends_score
FROM bars b ASOF LEFT JOIN side s ON b.symbol = s.symbol AND b.datetime >= s.date
"""

INTEREST_EXACT_FFILL_SQL = f"""{_BARS}, side AS ({STITCH_INTEREST_SERIES_SQL}), m AS (
  SELECT b.symbol, b.datetime, s.trends_score
  FROM bars b LEFT JOIN side s ON s.symbol = b.symbol AND s.date = b.datetime
)
SELECT symbol, datetime,
       coalesce(last_value(trends_score IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY datetime
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS trends_score
FROM m
"""

_TF = ", ".join(f"r{s}.{c} AS {o}_{s}T" for s in (5, 15) for c, o in
                (("open", "open"), ("high", "high"), ("low", "low"), ("close", "close"), ("volume", "vol")))

ATTACH_TIMEFRAMES_SQL = f"""{_BARS}, rs AS ({RESAMPLE_BARS_SQL.replace("WITH bars AS", "WITH bars2 AS").replace("FROM bars,", "FROM bars2,")}),
r5 AS (SELECT *, datetime + INTERVAL 4 MINUTE AS avail FROM rs WHERE rule = '5min'),
r15 AS (SELECT *, datetime + INTERVAL 14 MINUTE AS avail FROM rs WHERE rule = '15min')
SELECT b.symbol, b.datetime, {_TF}
FROM bars b
ASOF LEFT JOIN r5 ON b.symbol = r5.symbol AND b.datetime >= r5.avail
ASOF LEFT JOIN r15 ON b.symbol = r15.symbol AND b.datetime >= r15.avail
"""

_TF_FILL = ", ".join(
    f"last_value({o}_{s}T IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {o}_{s}T"
    for s in (5, 15) for o in ("open", "high", "low", "close", "vol")
)

ATTACH_TIMEFRAMES_AS_WRITTEN_SQL = f"""{_BARS}, rs AS ({RESAMPLE_BARS_SQL.replace("WITH bars AS", "WITH bars2 AS").replace("FROM bars,", "FROM bars2,")}),
m AS (
  SELECT b.symbol, b.datetime, {_TF}
  FROM bars b
  LEFT JOIN rs r5 ON r5.rule = '5min' AND r5.symbol = b.symbol AND r5.datetime = b.datetime
  LEFT JOIN rs r15 ON r15.rule = '15min' AND r15.symbol = b.symbol AND r15.datetime = b.datetime
)
SELECT symbol, datetime, {_TF_FILL} FROM m
"""

_RECURSIVE = f"""{_BARS.replace("WITH bars AS", "WITH RECURSIVE bars AS")},
n AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY datetime) - 1 AS rn,
         lag(close) OVER (PARTITION BY symbol ORDER BY datetime) AS pc
  FROM bars
), x AS (
  SELECT *, CASE WHEN rn = 0 THEN CAST(0 AS DOUBLE) ELSE close - pc END AS d,
         CASE WHEN rn = 0 THEN high - low ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr
  FROM n
), y AS (
  SELECT *, avg(tr) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS tr14 FROM x
), r(symbol, rn, e12, e26, g, l, atr, sig) AS (
  SELECT symbol, rn, close, close, greatest(d, CAST(0 AS DOUBLE)), greatest(-d, CAST(0 AS DOUBLE)), CAST(0 AS DOUBLE), CAST(NULL AS DOUBLE) FROM y WHERE rn = 0
  UNION ALL
  SELECT y.symbol, y.rn,
         r.e12 * (11.0 / 13) + y.close * (2.0 / 13),
         r.e26 * (25.0 / 27) + y.close * (2.0 / 27),
         r.g * (13.0 / 14) + greatest(y.d, CAST(0 AS DOUBLE)) / 14,
         r.l * (13.0 / 14) + greatest(-y.d, CAST(0 AS DOUBLE)) / 14,
         CASE WHEN y.rn < 13 THEN CAST(0 AS DOUBLE) WHEN y.rn = 13 THEN y.tr14 ELSE r.atr * (13.0 / 14) + y.tr / 14 END,
         CASE WHEN y.rn < 25 THEN NULL
              WHEN y.rn = 25 THEN (r.e12 * (11.0 / 13) + y.close * (2.0 / 13)) - (r.e26 * (25.0 / 27) + y.close * (2.0 / 27))
              ELSE r.sig * 0.8 + 0.2 * ((r.e12 * (11.0 / 13) + y.close * (2.0 / 13)) - (r.e26 * (25.0 / 27) + y.close * (2.0 / 27))) END
  FROM r JOIN y ON y.symbol = r.symbol AND y.rn = r.rn + 1
), rec AS (
  SELECT symbol, rn, e26 AS ema,
         CASE WHEN rn >= 13 THEN CASE WHEN l = 0 THEN CAST(100 AS DOUBLE) ELSE 100 - 100 / (1 + g / l) END END AS rsi14,
         CASE WHEN rn >= 25 THEN e12 - e26 END AS macd,
         CASE WHEN rn >= 33 THEN sig END AS macd_signal,
         atr AS atr14
  FROM r
)"""

EWM_CLOSE_SQL = f"""{_RECURSIVE}
SELECT n.symbol, n.datetime, CASE WHEN rec.rn >= 25 THEN rec.ema END AS ema
FROM n JOIN rec USING (symbol, rn)
"""

RSI14_SQL = f"""{_RECURSIVE}
SELECT n.symbol, n.datetime, rec.rsi14 FROM n JOIN rec USING (symbol, rn)
"""

MACD_SQL = f"""{_RECURSIVE}
SELECT n.symbol, n.datetime, rec.macd, rec.macd_signal, rec.macd - rec.macd_signal AS macd_diff
FROM n JOIN rec USING (symbol, rn)
"""

ATR14_SQL = f"""{_RECURSIVE}
SELECT n.symbol, n.datetime, rec.atr14 FROM n JOIN rec USING (symbol, rn)
"""


def _dataset_sql(mode: str) -> str:
    w = "OVER (PARTITION BY symbol ORDER BY datetime ROWS BETWEEN {lo} AND {hi})"

    def full(agg, x, lo, hi, n):
        ww = w.format(lo=lo, hi=hi)
        return f"CASE WHEN count({x}) {ww} = {n} THEN {agg}({x}) {ww} END"

    rets = ",\n".join(
        f"close / nullif(lag(close, {k}) OVER (PARTITION BY symbol ORDER BY datetime), 0) - 1 AS ret{k}" for k in RETURN_WINDOWS
    )
    vols = ",\n".join(full("stddev_samp", "ret1", f"{k - 1} PRECEDING", "CURRENT ROW", k) + f" AS vol{k}" for k in VOL_WINDOWS)
    lo, hi = ("1 FOLLOWING", "60 FOLLOWING") if mode == "causal" else ("58 PRECEDING", "1 FOLLOWING")
    tf_sql = ATTACH_TIMEFRAMES_SQL if mode == "causal" else ATTACH_TIMEFRAMES_AS_WRITTEN_SQL
    side_sql = INTEREST_ASOF_SQL if mode == "causal" else INTEREST_EXACT_FFILL_SQL

    def strip(sql: str) -> str:
        return sql.replace(_BARS, "WITH bars AS (SELECT * FROM bars_x)")

    feats = ", ".join(FEATURES)
    return f"""{_RECURSIVE}, bars_x AS (SELECT * FROM bars),
a AS (SELECT symbol, datetime, open, high, low, close, volume, {rets} FROM bars),
b AS (
  SELECT *, {vols},
         sum(close * volume) OVER (PARTITION BY symbol, CAST(datetime AS DATE) ORDER BY datetime
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
         sum(volume) OVER (PARTITION BY symbol, CAST(datetime AS DATE) ORDER BY datetime
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sv,
         lead(close, 60) OVER (PARTITION BY symbol ORDER BY datetime) / nullif(close, 0) - 1 AS ret_h,
         {full("max", "high", lo, hi, 60)} AS fhm, {full("min", "low", lo, hi, 60)} AS flm
  FROM a
), tf AS ({strip(tf_sql)}), sd AS ({strip(side_sql)}),
f AS (
  SELECT b.*, CASE WHEN sv <> 0 THEN pv / sv END AS vwap_day,
         rec.rsi14, rec.macd, rec.macd_signal, rec.macd - rec.macd_signal AS macd_diff, rec.atr14,
         tf.* EXCLUDE (symbol, datetime), sd.trends_score,
         CAST(CASE WHEN flm <= close * (1 - 0.0010) THEN 0 WHEN fhm >= close * (1 + 0.0015) THEN 1 END AS INTEGER) AS y_tp_sl
  FROM b JOIN (SELECT symbol, datetime, rn FROM n) nn USING (symbol, datetime) JOIN rec USING (symbol, rn)
  JOIN tf USING (symbol, datetime) JOIN sd USING (symbol, datetime)
)
SELECT symbol, datetime, {feats}, ret_h, y_tp_sl FROM f
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in FEATURES + LABELS)}
"""


BUILD_DATASET_SQL = _dataset_sql("causal")
BUILD_DATASET_AS_WRITTEN_SQL = _dataset_sql("as_written")

TIME_SPLIT_SQL = f"""WITH ds AS ({BUILD_DATASET_SQL.replace("WITH RECURSIVE", "WITH RECURSIVE", 1)})
SELECT symbol, datetime, row_number() OVER (PARTITION BY symbol ORDER BY datetime) - 1 AS row_no,
       CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY datetime) - 1
                 >= count(*) OVER (PARTITION BY symbol) - floor(count(*) OVER (PARTITION BY symbol) * 0.2)
            THEN 'valid' ELSE 'train' END AS split
FROM ds
"""

CLASS_BALANCE_SQL = f"""WITH ts AS ({TIME_SPLIT_SQL}), ds AS ({BUILD_DATASET_SQL})
SELECT symbol, count(*) FILTER (WHERE y_tp_sl = 1) AS n_pos, count(*) FILTER (WHERE y_tp_sl = 0) AS n_neg,
       count(*) FILTER (WHERE y_tp_sl = 0) / greatest(count(*) FILTER (WHERE y_tp_sl = 1), 1) AS pos_weight
FROM ds JOIN ts USING (symbol, datetime) WHERE split = 'train' GROUP BY symbol
"""
