"""From landed exchange dump lines to clean one-minute bars.

Dump files differ in their epoch unit (seconds, milliseconds or microseconds,
one unit per file, or UTC date text), some start with a header line, daily
re-downloads repeat minutes of the monthly files, and minutes go missing.
The operators here classify lines, resolve each file's unit from a per-file
aggregate, keep one line per (symbol, minute) and report gaps and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.timefns import decode_open_time, epoch_unit, is_date_text, is_digits
from barsmith.operators.sequence import halo_windows, number_rows
from barsmith.schemas import OHLCV


def classify_lines(dumps: DataFrame) -> DataFrame:
    """Flag header lines (``open_time`` neither epoch digits nor date text) and incomplete lines (a NULL price or volume)."""
    ot = F.col("open_time")
    return dumps.withColumns(
        {
            "_digits": F.coalesce(is_digits(ot), F.lit(False)),
            "_text": F.coalesce(is_date_text(ot), F.lit(False)),
        }
    ).withColumns(
        {
            "is_header": ~(F.col("_digits") | F.col("_text")),
            "is_incomplete": F.greatest(*[F.col(c).isNull() for c in OHLCV]),
        }
    )


def file_units(dumps: DataFrame) -> DataFrame:
    """One row per dump file: its epoch unit, its symbol and its line counts.

    The unit comes from the digit count of the file's largest epoch value;
    files without digit values are ``text``, files with both kinds ``mixed``.
    """
    lines = classify_lines(dumps)
    num = F.when(F.col("_digits") & ~F.col("is_header"), F.col("open_time").cast("decimal(38,0)"))
    per_file = lines.groupBy("source_file").agg(
        F.min("symbol").alias("symbol"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_header")).alias("n_header"),
        F.count_if(F.col("_digits")).alias("_n_digit"),
        F.count_if(F.col("_text")).alias("_n_text"),
        F.max(num).alias("_max_num"),
    )
    digit_unit = epoch_unit(F.length(F.col("_max_num").cast("string")))
    return per_file.withColumns(
        {
            "digit_unit": F.when(F.col("_n_digit") > 0, digit_unit),
            "unit": F.when(F.col("_n_digit") == 0, F.lit("text"))
            .when(F.col("_n_text") > 0, F.lit("mixed"))
            .otherwise(digit_unit),
        }
    ).drop("_n_digit", "_n_text", "_max_num")


def decode_lines(dumps: DataFrame, units: DataFrame | None = None) -> DataFrame:
    """Non-header lines with their decoded UTC bar start ``datetime``."""
    units = file_units(dumps) if units is None else units
    lines = classify_lines(dumps).filter(~F.col("is_header"))
    lines = lines.join(units.select("source_file", "digit_unit"), "source_file", "left")
    return lines.withColumn("datetime", decode_open_time(F.col("open_time"), F.col("digit_unit")))


def dump_file_report(dumps: DataFrame) -> DataFrame:
    """Per file: unit, header lines and the span of decoded bar times."""
    units = file_units(dumps)
    span = decode_lines(dumps, units).groupBy("source_file").agg(
        F.min("datetime").alias("first_time"), F.max("datetime").alias("last_time")
    )
    return units.join(span, "source_file", "left").select(
        "source_file", "symbol", "unit", "n_lines", "n_header", "first_time", "last_time"
    )


def clean_bars(dumps: DataFrame, with_file: bool = False) -> DataFrame:
    """One bar per (symbol, minute) from complete, non-header lines.

    Among lines of the same minute, the one from the file whose path sorts
    first (byte order), then the lowest line number, wins.  The choice is an
    aggregate, so repeated minutes are combined map-side before the shuffle.
    ``with_file`` adds ``source_file``, the file of that line.
    """
    columns = [*OHLCV, "source_file"] if with_file else OHLCV
    lines = decode_lines(dumps).filter(~F.col("is_incomplete") & F.col("datetime").isNotNull())
    pick = F.min_by(F.struct(*columns), F.struct("source_file", "line_no"))
    bars = lines.groupBy("symbol", "datetime").agg(pick.alias("_bar"))
    return bars.select("symbol", "datetime", *[F.col("_bar")[c].alias(c) for c in columns])


def find_gaps(bars: DataFrame, keys: tuple[str, ...] = ("symbol",), time: str = "datetime") -> DataFrame:
    """Bars that start more than one minute after the previous bar of their key, with the gap in minutes."""
    numbered = number_rows(bars.select(*keys, time), keys, [time])

    def build(d, w):
        return d.withColumn("prev_datetime", F.lag(time, 1).over(w))

    prev = halo_windows(numbered, keys, build, back=1, keep_block=False)
    gap = (F.unix_micros(F.col(time)) - F.unix_micros(F.col("prev_datetime"))).cast("double") / 60_000_000.0
    return prev.withColumn("gap_min", gap).filter(F.col("gap_min") > 1.0).select(*keys, time, "prev_datetime", "gap_min")


def ingest_audit(dumps: DataFrame, bars: DataFrame | None = None) -> DataFrame:
    """Per symbol: files and lines read, lines dropped as header, incomplete or duplicate, and bars kept."""
    bars = clean_bars(dumps) if bars is None else bars
    lines = classify_lines(dumps)
    per_symbol = lines.groupBy("symbol").agg(
        F.count_distinct("source_file").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_header")).alias("n_header"),
        F.count_if(~F.col("is_header") & F.col("is_incomplete")).alias("n_incomplete"),
    )
    kept = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_bars"))
    out = per_symbol.join(kept, "symbol", "left").withColumn("n_bars", F.coalesce("n_bars", F.lit(0)))
    dup = F.col("n_lines") - F.col("n_header") - F.col("n_incomplete") - F.col("n_bars")
    return out.select(
        "symbol", "n_files", "n_lines", "n_header", "n_incomplete", dup.cast("bigint").alias("n_duplicates"), "n_bars"
    )


# Reference SQL (DuckDB dialect) over the landed ``kline_dumps`` table, used by tests.
CLEAN_BARS_SQL = """
WITH lines AS (
  SELECT *,
         regexp_full_match(open_time, '[0-9]+') AS is_dig,
         regexp_full_match(open_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AS is_txt
  FROM kline_dumps
), units AS (
  SELECT source_file,
         length(CAST(max(CASE WHEN is_dig THEN CAST(open_time AS HUGEINT) END) AS VARCHAR)) AS nd
  FROM lines GROUP BY source_file
), dec AS (
  SELECT l.*,
         CASE WHEN is_dig THEN
                CASE WHEN u.nd <= 11 THEN to_timestamp(CAST(open_time AS BIGINT))
                     WHEN u.nd <= 14 THEN epoch_ms(CAST(open_time AS BIGINT))::TIMESTAMPTZ
                     ELSE make_timestamp(CAST(open_time AS BIGINT))::TIMESTAMPTZ END
              ELSE strptime(open_time, '%Y-%m-%d %H:%M:%S')::TIMESTAMP AT TIME ZONE 'UTC' END AS ts
  FROM lines l JOIN units u USING (source_file)
  WHERE (is_dig OR is_txt) AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY source_file, line_no) AS rn FROM dec
)
SELECT symbol, timezone('UTC', ts) AS datetime, open, high, low, close, volume
FROM ranked WHERE rn = 1
"""

DUMP_FILE_REPORT_SQL = """
WITH lines AS (
  SELECT *,
         regexp_full_match(open_time, '[0-9]+') AS is_dig,
         regexp_full_match(open_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AS is_txt
  FROM kline_dumps
), units AS (
  SELECT source_file, min(symbol) AS symbol, count(*) AS n_lines,
         count(*) FILTER (WHERE NOT is_dig AND NOT is_txt) AS n_header,
         count(*) FILTER (WHERE is_dig) AS n_dig, count(*) FILTER (WHERE is_txt) AS n_txt,
         length(CAST(max(CASE WHEN is_dig THEN CAST(open_time AS HUGEINT) END) AS VARCHAR)) AS nd
  FROM lines GROUP BY source_file
), dec AS (
  SELECT l.source_file,
         CASE WHEN is_dig THEN
                CASE WHEN u.nd <= 11 THEN to_timestamp(CAST(open_time AS BIGINT))
                     WHEN u.nd <= 14 THEN epoch_ms(CAST(open_time AS BIGINT))::TIMESTAMPTZ
                     ELSE make_timestamp(CAST(open_time AS BIGINT))::TIMESTAMPTZ END
              ELSE strptime(open_time, '%Y-%m-%d %H:%M:%S')::TIMESTAMP AT TIME ZONE 'UTC' END AS ts
  FROM lines l JOIN units u USING (source_file)
  WHERE is_dig OR is_txt
)
SELECT u.source_file, u.symbol,
       CASE WHEN n_dig = 0 THEN 'text' WHEN n_txt > 0 THEN 'mixed'
            WHEN nd <= 11 THEN 's' WHEN nd <= 14 THEN 'ms' ELSE 'us' END AS unit,
       n_lines, n_header,
       timezone('UTC', min(d.ts)) AS first_time, timezone('UTC', max(d.ts)) AS last_time
FROM units u LEFT JOIN dec d USING (source_file)
GROUP BY ALL
"""

KLINE_GAPS_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL}), p AS (
  SELECT symbol, datetime, lag(datetime) OVER (PARTITION BY symbol ORDER BY datetime) AS prev_datetime FROM bars
)
SELECT symbol, datetime, prev_datetime,
       CAST(epoch_us(datetime) - epoch_us(prev_datetime) AS DOUBLE) / 60000000.0 AS gap_min
FROM p WHERE prev_datetime IS NOT NULL AND epoch_us(datetime) - epoch_us(prev_datetime) > 60000000
"""

INGEST_AUDIT_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL}), l AS (
  SELECT *, NOT regexp_full_match(open_time, '[0-9]+')
            AND NOT regexp_full_match(open_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AS hdr
  FROM kline_dumps
), s AS (
  SELECT symbol, count(DISTINCT source_file) AS n_files, count(*) AS n_lines,
         count(*) FILTER (WHERE hdr) AS n_header,
         count(*) FILTER (WHERE NOT hdr AND (open IS NULL OR high IS NULL OR low IS NULL
                                             OR close IS NULL OR volume IS NULL)) AS n_incomplete
  FROM l GROUP BY symbol
), b AS (SELECT symbol, count(*) AS n_bars FROM bars GROUP BY symbol)
SELECT s.symbol, n_files, n_lines, n_header, n_incomplete,
       n_lines - n_header - n_incomplete - coalesce(n_bars, 0) AS n_duplicates, coalesce(n_bars, 0) AS n_bars
FROM s LEFT JOIN b USING (symbol)
"""
