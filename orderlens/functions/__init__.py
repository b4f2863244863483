"""Column expressions shared by the operators: calendar periods and exact measures."""

from orderlens.functions.periods import (
    calendar_date,
    month_label,
    month_text,
    monday_week_label,
    monday_week_number,
    service_week_label,
    year_text,
)
from orderlens.functions.measures import (
    elapsed_hundredths,
    elapsed_micros,
    fractional_minutes,
    hundredths_to_minutes,
    money_cents,
    net_delivered_gmv,
    rounded_ratio,
    row_total,
    to_double,
)

__all__ = [
    "calendar_date",
    "month_label",
    "month_text",
    "monday_week_label",
    "monday_week_number",
    "service_week_label",
    "year_text",
    "elapsed_hundredths",
    "elapsed_micros",
    "fractional_minutes",
    "hundredths_to_minutes",
    "money_cents",
    "net_delivered_gmv",
    "rounded_ratio",
    "row_total",
    "to_double",
]
