"""Exact measures: durations, money and rounded ratios.

Reports round "half away from zero". Rounding a binary double can land on the
wrong side of a tie, so every rounded figure here is computed from integers:
counts, money in cents and durations in microseconds or hundredths of a
minute. ``rounded_ratio(a, b, n)`` returns ``a / b`` rounded to ``n`` places
with pure integer arithmetic on ``decimal(38,0)`` values, which is exact for
any sum that a cluster can produce, and only the final value becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"
_MICROS_PER_HUNDREDTH = 600_000
_MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``a div b``)."""
    return F.call_function("div", a, b)


def rounded_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    Both inputs must hold whole numbers (longs, or decimals without a
    fraction). The result is a double, or null when ``den`` is 0 or null.
    """
    scale = 10**places
    n = _col(num).cast(_WIDE) * F.lit(scale)
    d = F.nullif(_col(den).cast(_WIDE), F.lit(0).cast(_WIDE))
    magnitude = _div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return signed.cast("double") / F.lit(float(scale))


def row_total(weight: str | None = None, where: Column | None = None) -> Column:
    """Number of rows, or of those for which ``where`` holds. If a row stands
    for several equal ones, ``weight`` names the column with their number."""
    if weight is None:
        return F.count(F.lit(1)) if where is None else F.count_if(where)
    rows = F.col(weight) if where is None else F.when(where, F.col(weight))
    return F.coalesce(F.sum(rows), F.lit(0))


def money_cents(amount: Column | str) -> Column:
    """A money value (decimal with two places) as whole cents."""
    return (_col(amount) * 100).cast(_WIDE)


def to_double(c: Column | str) -> Column:
    return _col(c).cast("double")


_MICROS_PER_DAY = 86_400_000_000


def _micros_of_day(ts: Column) -> Column:
    seconds = F.extract(F.lit("SECOND"), ts)  # decimal(8,6): seconds with fraction
    return (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1_000_000 + (seconds * 1_000_000).cast("long")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Wall-clock ``end - start`` in microseconds; null if either is null.

    Order timestamps carry no zone. Spark's ``timestamp_diff`` would read
    them in the session time zone, which shifts a span crossing a daylight
    saving change, so the difference is taken as whole calendar days plus
    the difference of the times of day.
    """
    a, b = _col(start), _col(end)
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("long")
    return days * _MICROS_PER_DAY + _micros_of_day(b) - _micros_of_day(a)


def fractional_minutes(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in unrounded fractional minutes (seconds count)."""
    return elapsed_micros(start, end) / F.lit(float(_MICROS_PER_MINUTE))


def elapsed_hundredths(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in minutes rounded half away from zero to 2 places,
    returned as a whole number of hundredths of a minute (a long)."""
    d = elapsed_micros(start, end)
    magnitude = _div(F.abs(d) + F.lit(_MICROS_PER_HUNDREDTH // 2), F.lit(_MICROS_PER_HUNDREDTH))
    return F.when(d < 0, -magnitude).otherwise(magnitude)


def hundredths_to_minutes(h: Column | str) -> Column:
    """Hundredths of a minute back to (rounded) minutes as a double."""
    return _col(h).cast("double") / F.lit(100.0)


def net_delivered_gmv(total_sum: Column, discount_sum: Column) -> Column:
    """Sum of amounts minus sum of discounts; a group whose discounts are all
    null subtracts nothing, and a group with no rows gives 0."""
    return F.coalesce(total_sum, F.lit(0)) - F.coalesce(discount_sum, F.lit(0))
