"""Reporting periods, literals, and stretches of periods in which something holds."""

from meterwise.functions.periods import (
    Periods,
    as_date,
    date_lit,
    day_spine,
    month_spine,
    period_bounds,
    ts_lit,
)

__all__ = [
    "Periods", "as_date", "date_lit", "day_spine", "month_spine", "period_bounds", "ts_lit",
]
