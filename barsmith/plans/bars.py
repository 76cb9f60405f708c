"""Jobs over clean bars: ingest reports, resampled bars and indicator tables.

Each job takes the session and the root folder of the landed tables and
returns a DataFrame; nothing is collected.  ``ingest`` additionally writes the
clean bar table and its reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import indicators as ind
from barsmith.operators import ingest as ing
from barsmith.operators.resample import resample_dense, resample_ohlcv
from barsmith.operators.sequence import number_rows
from barsmith.schemas import OHLCV, RETURN_WINDOWS, ROLL_WINDOWS, VOL_WINDOWS
from barsmith.session import ensure_utc
from barsmith.sources.tables import table

KEYS = ("symbol",)
BAR_KEY = ["symbol", "datetime"]


def load_clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean one-minute bars derived from the landed dump lines."""
    ensure_utc(spark)
    return ing.clean_bars(table(spark, root, "kline_dumps"))


def numbered_bars(spark: SparkSession, root: str) -> DataFrame:
    return number_rows(load_clean_bars(spark, root), KEYS, ["datetime"])


def ingest_klines(spark: SparkSession, root: str) -> DataFrame:
    return load_clean_bars(spark, root)


def dump_file_units(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return ing.dump_file_report(table(spark, root, "kline_dumps"))


def kline_gaps(spark: SparkSession, root: str) -> DataFrame:
    return ing.find_gaps(load_clean_bars(spark, root))


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return ing.ingest_audit(table(spark, root, "kline_dumps"))


def resample_bars(spark: SparkSession, root: str) -> DataFrame:
    return resample_ohlcv(load_clean_bars(spark, root), ("5min", "15min", "1h"))


def dense_resample(spark: SparkSession, root: str) -> DataFrame:
    return resample_dense(load_clean_bars(spark, root), ("5min", "15min"))


def bar_returns(spark: SparkSession, root: str) -> DataFrame:
    out = ind.bar_indicators(numbered_bars(spark, root), KEYS, returns=RETURN_WINDOWS, vols=(), recursive=False)
    return out.select(*BAR_KEY, *[f"ret{n}" for n in RETURN_WINDOWS])


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    out = ind.bar_indicators(numbered_bars(spark, root), KEYS, returns=(1,), vols=VOL_WINDOWS, recursive=False)
    return out.select(*BAR_KEY, *[f"vol{n}" for n in VOL_WINDOWS])


def rolling_means(spark: SparkSession, root: str) -> DataFrame:
    out = ind.bar_indicators(numbered_bars(spark, root), KEYS, returns=(), vols=(), means=ROLL_WINDOWS, recursive=False)
    return out.select(*BAR_KEY, *[f"roll_mean{n}" for n in ROLL_WINDOWS])


def rolling_extremes(spark: SparkSession, root: str) -> DataFrame:
    out = ind.bar_indicators(numbered_bars(spark, root), KEYS, returns=(), vols=(), extremes=ROLL_WINDOWS, recursive=False)
    return out.select(*BAR_KEY, *[c for n in ROLL_WINDOWS for c in (f"roll_max{n}", f"roll_min{n}")])


def ewm_close(spark: SparkSession, root: str, span: int = 26) -> DataFrame:
    out = ind.bar_indicators(
        numbered_bars(spark, root), KEYS, returns=(), vols=(), recursive=True,
        rsi=False, macd=False, atr=False, ema_spans=(span,),
    )
    return out.select(*BAR_KEY, F.col(f"ema{span}").alias("ema"))


def rsi14(spark: SparkSession, root: str) -> DataFrame:
    out = ind.bar_indicators(numbered_bars(spark, root), KEYS, returns=(), vols=(), macd=False, atr=False)
    return out.select(*BAR_KEY, "rsi14")


def macd(spark: SparkSession, root: str) -> DataFrame:
    out = ind.bar_indicators(numbered_bars(spark, root), KEYS, returns=(), vols=(), rsi=False, atr=False)
    return out.select(*BAR_KEY, "macd", "macd_signal", "macd_diff")


def atr14(spark: SparkSession, root: str) -> DataFrame:
    out = ind.bar_indicators(numbered_bars(spark, root), KEYS, returns=(), vols=(), rsi=False, macd=False)
    return out.select(*BAR_KEY, "atr14")


def session_vwap(spark: SparkSession, root: str) -> DataFrame:
    return ind.session_vwap(load_clean_bars(spark, root)).select(*BAR_KEY, "vwap_day")


def forward_return(spark: SparkSession, root: str, h: int = ind.HORIZON) -> DataFrame:
    out = ind.bar_indicators(numbered_bars(spark, root), KEYS, returns=(), vols=(), forward=h, recursive=False)
    return out.select(*BAR_KEY, "ret_h")


def barrier_labels(spark: SparkSession, root: str, mode: str = "causal", h: int = ind.HORIZON) -> DataFrame:
    out = ind.bar_indicators(numbered_bars(spark, root), KEYS, returns=(), vols=(), barrier=(h, mode), recursive=False)
    return out.select(*BAR_KEY, "fut_high_max", "fut_low_min", "y_tp_sl")


def barrier_labels_as_written(spark: SparkSession, root: str) -> DataFrame:
    return barrier_labels(spark, root, mode="as_written")


def resampled_returns_volatility(spark: SparkSession, root: str) -> DataFrame:
    """15-minute bars with 1, 3 and 5-bar returns and 3 and 5-bar volatility, counted in 15-minute rows."""
    m15 = resample_ohlcv(load_clean_bars(spark, root), ("15min",)).drop("rule", "n_bars")
    out = ind.bar_indicators(number_rows(m15, KEYS, ["datetime"]), KEYS, returns=(1, 3, 5), vols=(3, 5), recursive=False)
    return out.select(*BAR_KEY, *OHLCV, "ret1", "ret3", "ret5", "vol3", "vol5")


# Reference SQL (DuckDB dialect) over the landed tables, used by tests.
_BARS = f"WITH bars AS ({ing.CLEAN_BARS_SQL})"
_RULES = "(VALUES ('5min', 300), ('15min', 900), ('1h', 3600)) AS r(rule, s)"

RESAMPLE_BARS_SQL = f"""{_BARS}, b AS (
  SELECT symbol, rule, datetime AS t,
         make_timestamp(epoch_us(datetime) - epoch_us(datetime) % (CAST(s AS BIGINT) * 1000000)) AS bucket,
         open, high, low, close, volume
  FROM bars, {_RULES}
)
SELECT symbol, rule, bucket AS datetime, arg_min(open, t) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, t) AS close, sum(volume) AS volume, count(*) AS n_bars
FROM b GROUP BY symbol, rule, bucket
"""

DENSE_RESAMPLE_SQL = f"""WITH rs AS ({RESAMPLE_BARS_SQL.replace(_RULES, "(VALUES ('5min', 300), ('15min', 900)) AS r(rule, s)")}),
span AS (
  SELECT symbol, rule, min(datetime) AS lo, max(datetime) AS hi,
         CASE rule WHEN '5min' THEN 300 ELSE 900 END AS s
  FROM rs GROUP BY symbol, rule
), grid AS (
  SELECT symbol, rule, unnest(generate_series(lo, hi, to_seconds(s))) AS datetime FROM span
)
SELECT g.symbol, g.rule, g.datetime, rs.open, rs.high, rs.low, rs.close,
       coalesce(rs.volume, 0) AS volume, coalesce(rs.n_bars, 0) AS n_bars
FROM grid g LEFT JOIN rs USING (symbol, rule, datetime)
"""

_W = "OVER (PARTITION BY symbol ORDER BY datetime ROWS BETWEEN {lo} AND {hi})"


def _full(agg: str, x: str, lo: str, hi: str, n: int) -> str:
    w = _W.format(lo=lo, hi=hi)
    return f"CASE WHEN count({x}) {w} = {n} THEN {agg}({x}) {w} END"


BAR_RETURNS_SQL = f"""{_BARS}
SELECT symbol, datetime,
""" + ",\n".join(
    f"  close / nullif(lag(close, {n}) OVER (PARTITION BY symbol ORDER BY datetime), 0) - 1 AS ret{n}"
    for n in RETURN_WINDOWS
) + "\nFROM bars"

ROLLING_VOLATILITY_SQL = f"""{_BARS}, r AS (
  SELECT symbol, datetime, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY datetime), 0) - 1 AS ret1
  FROM bars
)
SELECT symbol, datetime,
""" + ",\n".join(
    "  " + _full("stddev_samp", "ret1", f"{n - 1} PRECEDING", "CURRENT ROW", n) + f" AS vol{n}" for n in VOL_WINDOWS
) + "\nFROM r"

ROLLING_MEANS_SQL = f"""{_BARS}
SELECT symbol, datetime,
""" + ",\n".join(
    "  " + _full("avg", "close", f"{n - 1} PRECEDING", "CURRENT ROW", n) + f" AS roll_mean{n}" for n in ROLL_WINDOWS
) + "\nFROM bars"

ROLLING_EXTREMES_SQL = f"""{_BARS}
SELECT symbol, datetime,
""" + ",\n".join(
    "  " + _full("max", "high", f"{n - 1} PRECEDING", "CURRENT ROW", n) + f" AS roll_max{n},\n"
    + "  " + _full("min", "low", f"{n - 1} PRECEDING", "CURRENT ROW", n) + f" AS roll_min{n}"
    for n in ROLL_WINDOWS
) + "\nFROM bars"

SESSION_VWAP_SQL = f"""{_BARS}, s AS (
  SELECT symbol, datetime,
         sum(close * volume) OVER w AS pv, sum(volume) OVER w AS v
  FROM bars
  WINDOW w AS (PARTITION BY symbol, CAST(datetime AS DATE) ORDER BY datetime
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT symbol, datetime, CASE WHEN v <> 0 THEN pv / v END AS vwap_day FROM s
"""

FORWARD_RETURN_SQL = f"""{_BARS}
SELECT symbol, datetime,
       lead(close, 60) OVER (PARTITION BY symbol ORDER BY datetime) / nullif(close, 0) - 1 AS ret_h
FROM bars
"""


def _barrier_sql(lo: str, hi: str) -> str:
    return f"""{_BARS}, e AS (
  SELECT symbol, datetime, close,
         {_full("max", "high", lo, hi, 60)} AS fut_high_max,
         {_full("min", "low", lo, hi, 60)} AS fut_low_min
  FROM bars
)
SELECT symbol, datetime, fut_high_max, fut_low_min,
       CAST(CASE WHEN fut_low_min <= close * (1 - 0.0010) THEN 0
                 WHEN fut_high_max >= close * (1 + 0.0015) THEN 1 END AS INTEGER) AS y_tp_sl
FROM e
"""


BARRIER_LABELS_SQL = _barrier_sql("1 FOLLOWING", "60 FOLLOWING")
BARRIER_LABELS_AS_WRITTEN_SQL = _barrier_sql("58 PRECEDING", "1 FOLLOWING")

RESAMPLED_RETURNS_VOLATILITY_SQL = f"""WITH rs AS ({RESAMPLE_BARS_SQL}), m AS (
  SELECT symbol, datetime, open, high, low, close, volume,
         close / nullif(lag(close, 1) OVER (PARTITION BY symbol ORDER BY datetime), 0) - 1 AS ret1,
         close / nullif(lag(close, 3) OVER (PARTITION BY symbol ORDER BY datetime), 0) - 1 AS ret3,
         close / nullif(lag(close, 5) OVER (PARTITION BY symbol ORDER BY datetime), 0) - 1 AS ret5
  FROM rs WHERE rule = '15min'
)
SELECT symbol, datetime, open, high, low, close, volume, ret1, ret3, ret5,
       {_full("stddev_samp", "ret1", "2 PRECEDING", "CURRENT ROW", 3)} AS vol3,
       {_full("stddev_samp", "ret1", "4 PRECEDING", "CURRENT ROW", 5)} AS vol5
FROM m
"""
