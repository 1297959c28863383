"""Time conversions used by the feed and the summaries.

All of them assume the UTC session that :func:`seisflow.session.configure` sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def event_time(epoch_millis: Column) -> Column:
    """Feed time (epoch milliseconds) as a UTC timestamp; null stays null."""
    return F.timestamp_millis(epoch_millis)


def iso_offset_text(ts: Column) -> Column:
    """ISO 8601 text with a ``+00:00`` offset, adding six fraction digits only
    when the time has a fraction: ``2023-11-14T22:13:20+00:00`` or
    ``2023-11-14T22:13:20.123000+00:00``."""
    fraction = F.when(
        F.pmod(F.unix_micros(ts), F.lit(1_000_000)) != 0,
        F.concat(F.lit("."), F.date_format(ts, "SSSSSS")),
    ).otherwise(F.lit(""))
    return F.concat(F.date_format(ts, ISO_SECONDS), fraction, F.lit("+00:00"))


def iso_zulu_text(ts: Column) -> Column:
    """ISO 8601 text with a ``Z`` suffix, as the feed's request parameters use."""
    return F.date_format(ts, ISO_SECONDS + "'Z'")


def utc_day(ts: Column) -> Column:
    """The timestamp truncated to 00:00 UTC."""
    return F.date_trunc("DAY", ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(ts)


def is_midnight(ts: Column) -> Column:
    return ts == F.date_trunc("DAY", ts)


def landing_name(window_start: Column, window_end: Column) -> Column:
    """File name a raw feed response is landed under:
    ``earthquake_YYYYMMDD-YYYYMMDD.json`` for whole-day bounds, otherwise
    ``earthquake_YYYYMMDDHHmm-YYYYMMDDHHmm.json`` so that windows within one
    day get distinct names."""
    whole_days = is_midnight(window_start) & is_midnight(window_end)
    fmt_day = F.concat(
        F.date_format(window_start, "yyyyMMdd"), F.lit("-"), F.date_format(window_end, "yyyyMMdd")
    )
    fmt_minute = F.concat(
        F.date_format(window_start, "yyyyMMddHHmm"),
        F.lit("-"),
        F.date_format(window_end, "yyyyMMddHHmm"),
    )
    return F.concat(
        F.lit("earthquake_"), F.when(whole_days, fmt_day).otherwise(fmt_minute), F.lit(".json")
    )
