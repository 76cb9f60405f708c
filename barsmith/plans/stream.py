"""Jobs over the landed message stream: quarantine, closed bars, the bar table and late bars.

The streaming jobs run their query to the end of the available input
(``availableNow``), write to a fresh folder under the shared checkpoint root
and return the written result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import joins as J
from barsmith.operators import logs as L
from barsmith.operators import messages as M
from barsmith.operators.sequence import number_rows
from barsmith.plans.dataset import STITCH_INTEREST_SERIES_SQL, load_side
from barsmith.session import ensure_utc, scratch_path
from barsmith.sources.tables import table
from barsmith.streaming import bars as S
from barsmith.streaming import running as R
from barsmith.streaming.series import Series


def _source(root: str) -> str:
    return f"{root.rstrip('/')}/kline_messages.parquet"


def message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return M.quarantine(table(spark, root, "kline_messages"))


def stream_closed_bars(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    out = scratch_path(spark, "closed-bars")
    q = S.start_closed_bars(S.message_stream(spark, _source(root)), f"{out}/bars", f"{out}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/bars").select(*M.BAR_COLUMNS)


def run_bar_table(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the bar table under ``out`` up to date with ``source`` and return it."""
    ensure_utc(spark)
    q = S.start_bar_table(
        S.message_stream(spark, source, max_files_per_trigger),
        f"{out}/bars", f"{out}/quarantine", f"{out}/counts", f"{out}/_checkpoint",
    )
    q.awaitTermination()
    return S.read_bar_table(spark, f"{out}/bars")


def stream_bars_to_table(spark: SparkSession, root: str) -> DataFrame:
    return run_bar_table(spark, _source(root), scratch_path(spark, "bar-table"))


def late_stream_bars(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return M.late_bars(M.bar_table(table(spark, root, "kline_messages")))


#: Bars a symbol's stream needs before the first scored bar: 59 warm-up bars,
#: then the 60th, whose 60-bar return cannot exist yet, is skipped.
WARMUP_BARS = 59


def warmup_gate(bar_table: DataFrame) -> DataFrame:
    """Number each symbol's bars by time (1-based) and mark warm-up, skipped and scored bars."""
    numbered = number_rows(bar_table.select("symbol", "datetime"), ["symbol"], ["datetime"], out="bar_no")
    k = F.col("bar_no") + 1
    status = F.when(k <= WARMUP_BARS, "warmup").when(k == WARMUP_BARS + 1, "skipped").otherwise("scored")
    return numbered.select("symbol", "datetime", k.cast("bigint").alias("bar_no"), status.alias("status"))


def interest_enrich(bar_table: DataFrame, side: DataFrame) -> DataFrame:
    """The side-series value in force at each bar (latest date at or before it), 0 when none or NULL."""
    out = J.attach(bar_table.select("symbol", "datetime"), [J.side_asof(side)])
    return out.select("symbol", "datetime", F.coalesce("trends_score", F.lit(0.0)).alias("trends_score"))


def stream_warmup_gate(spark: SparkSession, root: str) -> DataFrame:
    return warmup_gate(stream_bars_to_table(spark, root))


def stream_interest_enrich(spark: SparkSession, root: str) -> DataFrame:
    return interest_enrich(stream_bars_to_table(spark, root), load_side(spark, root))


def run_features(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the indicators under ``out`` up to date with the messages in ``source`` and return them."""
    ensure_utc(spark)
    results = {name: "double" for name in R.INDICATORS}
    series = Series(out, ["symbol"], "datetime", F.struct("recv_time", "payload"), ["open", "high", "low", "close"], R.indicators_step, results)
    series.run(M.closed_bars(S.message_stream(spark, source, max_files_per_trigger), keep_payload=True)).awaitTermination()
    return series.read(spark)


def stream_features(spark: SparkSession, root: str) -> DataFrame:
    """Indicators of every streamed bar over the whole stream of its symbol."""
    return run_features(spark, _source(root), scratch_path(spark, "stream-features"))


def run_positions(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the positions under ``out`` up to date with the logged decisions in ``source`` and return them."""
    ensure_utc(spark)
    results = {"scored": "boolean", "action": "string", "equity": "double"}
    series = Series(out, ["symbol", "tag"], "datetime", L.arm_priority(), ["close", "pred_ret", "proba"], R.positions_step, results)
    series.run(S.message_stream(spark, source, max_files_per_trigger)).awaitTermination()
    return series.read(spark).drop("scored")


def stream_positions(spark: SparkSession, root: str) -> DataFrame:
    """Action and account value of every scored row of every arm, by the live rule."""
    return run_positions(spark, f"{root.rstrip('/')}/decision_logs.parquet", scratch_path(spark, "stream-positions"))


STREAM_WARMUP_GATE_SQL = f"""WITH t AS ({M.STREAM_BARS_TO_TABLE_SQL}),
n AS (SELECT symbol, datetime, row_number() OVER (PARTITION BY symbol ORDER BY datetime) AS bar_no FROM t)
SELECT symbol, datetime, bar_no,
       CASE WHEN bar_no <= 59 THEN 'warmup' WHEN bar_no = 60 THEN 'skipped' ELSE 'scored' END AS status
FROM n
"""

STREAM_INTEREST_ENRICH_SQL = f"""WITH t AS ({M.STREAM_BARS_TO_TABLE_SQL}), side AS ({STITCH_INTEREST_SERIES_SQL})
SELECT t.symbol, t.datetime, coalesce(s.trends_score, 0) AS trends_score
FROM t ASOF LEFT JOIN side s ON t.symbol = s.symbol AND t.datetime >= s.date
"""
