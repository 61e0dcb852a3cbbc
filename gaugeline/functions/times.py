"""Time and number parsing.

All times are local wall-clock ``TIMESTAMP_NTZ`` values. Helpers avoid functions that
return zoned ``TIMESTAMP`` so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# A UTC offset written as [+-]hh:mm.
OFFSET_TEXT = r"^[+-][0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def truncate_to_second(ts) -> Column:
    """Drop the fraction of a second from a ``TIMESTAMP_NTZ`` value."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.second(ts).cast("decimal(8,6)"))


def utc_offset_hours(local, utc) -> Column:
    """Hour boundaries crossed going from ``utc`` to ``local``; negative when local is earlier.

    Minutes and seconds are ignored: from 07:00 to 03:30 on one day is -4.
    """
    local, utc = _col(local), _col(utc)
    days = F.datediff(F.to_date(local), F.to_date(utc))
    return (days * 24 + F.hour(local) - F.hour(utc)).cast("int")


def plain_number(text) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    text = _col(text)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def offset_text_hours(text) -> Column:
    """``[+-]hh:mm`` as signed hours (``-03:30`` is -3.5); NULL for anything else."""
    text = _col(text)
    sign = F.when(F.substring(text, 1, 1) == "-", F.lit(-1.0)).otherwise(F.lit(1.0))
    hours = F.substring(text, 2, 2).cast("double") + F.substring(text, 5, 2).cast("double") / 60.0
    return F.when(text.rlike(OFFSET_TEXT), sign * hours)


def split_local_time(date_time_text) -> Column:
    """Local time: the first 19 characters with ``T`` as a space; NULL when unreadable."""
    head = F.replace(F.substring(_col(date_time_text), 1, 19), F.lit("T"), F.lit(" "))
    return head.try_cast("timestamp_ntz")


def split_offset_text(date_time_text) -> Column:
    """The last six characters of a ``dateTime`` text when they are ``[+-]hh:mm``, else NULL."""
    text = _col(date_time_text)
    tail = F.substring(text, -6, 6)
    return F.when(F.length(text) >= 6, F.when(tail.rlike(OFFSET_TEXT), tail))


def iso_local_time(date_time_text) -> Column:
    """A whole ``dateTime`` text with ``T`` as a space, as a local time; NULL when unreadable."""
    return F.replace(_col(date_time_text), F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz")
