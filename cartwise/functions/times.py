"""Order time: strict parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The only accepted shape of an order time: YYYY-MM-DDTHH:MM:SS, no zone, no
# fraction, no surrounding spaces.
ORDER_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_time(text: Column | str) -> Column:
    """Text to TIMESTAMP_NTZ, or null when it is not a real moment in the ISO shape.

    The shape check comes first because the cast alone also accepts forms such
    as ``2026-2-28`` or a bare year; the cast then rejects impossible dates
    (``2026-02-30``) and hours past 23.
    """
    text = _col(text)
    return F.when(text.rlike(ORDER_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def order_date(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def order_hour(ts: Column | str) -> Column:
    return F.hour(_col(ts))


def weekday_name(day: Column | str) -> Column:
    """Full English day name, Monday to Sunday."""
    return F.date_format(_col(day), "EEEE")


def weekday_number(day: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(_col(day)) + 1


def iso_time_text(ts: Column | str) -> Column:
    """Timestamp as ``YYYY-MM-DDTHH:MM:SS``."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss")
