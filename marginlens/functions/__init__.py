"""Column expressions shared by the jobs: safe ratios, period keys, report filters."""

from marginlens.functions.exprs import (
    as_double,
    month_start,
    monday_week_label,
    pct,
    period_key,
    ratio,
    sum_or_zero,
)
from marginlens.functions.filters import ReportFilter

__all__ = [
    "ReportFilter",
    "as_double",
    "month_start",
    "monday_week_label",
    "pct",
    "period_key",
    "ratio",
    "sum_or_zero",
]
