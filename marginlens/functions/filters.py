"""The report filter shared by every filtered report.

A filter is an inclusive date range on ``transaction_date`` plus optional
lists of product categories, customer segments and sales regions.  Values are
bound as literals through ``Column.isin`` and never spliced into SQL text, so
a value that looks like SQL is just an unknown literal that matches nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Values = Sequence[str] | str | None


def _as_list(values: Values) -> list[str]:
    if values is None:
        return []
    if isinstance(values, str):
        return [values]
    return list(values)


def _as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class ReportFilter:
    """Date range and dimension lists; an empty or missing list means no filter.

    A missing date bound defaults to the earliest / latest transaction date of
    the rows filtered, which is the same as not bounding that side.
    """

    start_date: str | dt.date | None = None
    end_date: str | dt.date | None = None
    categories: Values = None
    segments: Values = None
    regions: Values = None
    date_column: str = "transaction_date"
    period_column: str | None = "period"

    def predicate(self, columns: Sequence[str] = ()) -> Column:
        """The filter as one Column.

        When the frame has a 'yyyy-MM' period column (pass ``columns``), the
        date range is repeated on it, which lets a table partitioned by
        period skip whole months.
        """
        cond = F.lit(True)
        start, end = self.bounds()
        if start is not None:
            cond = cond & (F.col(self.date_column) >= F.lit(start))
        if end is not None:
            cond = cond & (F.col(self.date_column) <= F.lit(end))
        if self.period_column and self.period_column in columns:
            cond = cond & self._months()
        return cond & self._lists()

    def bounds(self) -> tuple[dt.date | None, dt.date | None]:
        """First and last date, None where the range is open."""
        return _as_date(self.start_date), _as_date(self.end_date)

    def month_predicate(self) -> Column:
        """The filter for rows that stand for whole months: every month that the range touches passes."""
        return self._months() & self._lists()

    def _months(self) -> Column:
        cond = F.lit(True)
        start, end = self.bounds()
        if start is not None:
            cond = cond & (F.col(self.period_column) >= F.lit(start.strftime("%Y-%m")))
        if end is not None:
            cond = cond & (F.col(self.period_column) <= F.lit(end.strftime("%Y-%m")))
        return cond

    def _lists(self) -> Column:
        cond = F.lit(True)
        for column, values in (
            ("product_category", self.categories),
            ("customer_segment", self.segments),
            ("sales_region", self.regions),
        ):
            wanted = _as_list(values)
            if wanted:
                cond = cond & F.col(column).isin(wanted)
        return cond

    def apply(self, frame: DataFrame) -> DataFrame:
        return frame.filter(self.predicate(frame.columns))

    def dimensions_only(self) -> "ReportFilter":
        """The same lists without a date range."""
        return ReportFilter(categories=self.categories, segments=self.segments, regions=self.regions)


NO_FILTER = ReportFilter()
