"""Time expressions: epoch decoding, UTC handling, elapsed time and tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def is_digits(c: Column) -> Column:
    return c.rlike(DIGITS)


def is_date_text(c: Column) -> Column:
    return c.rlike(DATE_TEXT)


def epoch_unit(max_digits: Column) -> Column:
    """Unit of a file from the digit count of its largest epoch value: up to 11 digits seconds, up to 14 milliseconds, else microseconds."""
    return F.when(max_digits <= 11, F.lit("s")).when(max_digits <= 14, F.lit("ms")).otherwise(F.lit("us"))


def decode_open_time(text: Column, unit: Column) -> Column:
    """Bar start from an epoch-digit value in ``unit``, or from UTC ``YYYY-MM-DD HH:MM:SS`` text."""
    num = F.when(is_digits(text), text.cast("decimal(38,0)").cast("bigint"))
    from_epoch = (
        F.when(unit == "s", F.timestamp_seconds(num))
        .when(unit == "ms", F.timestamp_millis(num))
        .otherwise(F.timestamp_micros(num))
    )
    from_text = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(is_digits(text), from_epoch).when(is_date_text(text), from_text)


def as_utc(c: Column) -> Column:
    """A naive (wall-clock) timestamp read as UTC; requires a UTC session."""
    return c.cast("timestamp")


def elapsed_minutes(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 60_000_000.0


def add_minutes(t: Column, n: int | Column) -> Column:
    return F.timestamp_add("MINUTE", n if isinstance(n, Column) else F.lit(n), t)


def session_date(t: Column) -> Column:
    """UTC calendar day of a bar (UTC session)."""
    return F.to_date(t)


def iso_time(t: Column) -> Column:
    return F.date_format(t, "yyyy-MM-dd'T'HH:mm:ssXXX")


def hour_tag(t: Column) -> Column:
    """Year-month-day-hour tag used to name retrained models."""
    return F.date_format(t, "yyyyMMddHH")


def floor_to(t: Column, seconds: int) -> Column:
    """Start of the ``seconds``-wide bucket holding ``t``, aligned to 1970-01-01 UTC."""
    micros = F.unix_micros(t)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
