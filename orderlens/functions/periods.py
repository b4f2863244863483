"""Calendar buckets for order timestamps.

All functions take and return Columns and work on zone-less timestamps
(``timestamp_ntz``), so the session time zone never shifts a bucket.

Two notions of "week" are in use by the service:

* activity weeks (``monday_week_number``): Monday-to-Sunday weeks numbered
  within the year, ``'00'`` for the days before the year's first Monday, up to
  ``'53'``; a week spanning New Year is split in two;
* service weeks (``service_week_label``): each date is labelled with the last
  Monday strictly before it, so weeks run Tuesday to Monday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(ts)


def year_text(ts: Column | str) -> Column:
    """Four-digit year as text, e.g. ``'2025'``."""
    return F.lpad(F.year(ts).cast("string"), 4, "0")


def month_text(ts: Column | str) -> Column:
    """Two-digit month as text, ``'01'`` to ``'12'``."""
    return F.lpad(F.month(ts).cast("string"), 2, "0")


def monday_week_number(ts: Column | str) -> Column:
    """Number of the year's Mondays on or before the date, as two-digit text.

    ``weekday`` is 0 for Monday, so ``(day_of_year + 6 - weekday) div 7`` counts
    the Mondays from 1 January up to the date inclusive.
    """
    d = F.to_date(ts)
    n = (F.dayofyear(d) + F.lit(6) - F.weekday(d)).cast("long")
    return F.lpad(F.floor(n / F.lit(7)).cast("string"), 2, "0")


def service_week_label(ts: Column | str) -> Column:
    """The last Monday strictly before the date (Tuesday-to-Monday weeks)."""
    return F.trunc(F.date_sub(F.to_date(ts), 1), "week")


def monday_week_label(ts: Column | str) -> Column:
    """The Monday on or before the date (ordinary Monday-to-Sunday weeks)."""
    return F.trunc(F.to_date(ts), "week")


def month_label(ts: Column | str) -> Column:
    """First day of the calendar month."""
    return F.trunc(F.to_date(ts), "month")
