"""Monthly summaries of the line margin from which any slice can be counted exactly.

Sums add up over months and dimensions, distinct counts do not: a customer who buys in
two months is still one customer.  So the summaries keep *which* orders and customers
occur, as bitmaps over numbered ids, and bitmaps of any months, categories, segments and
regions can be merged.  A report then reads rows whose number depends on the months and
dimensions, and bitmaps of one bit per order, instead of the lines.

Ids are numbered in the order of the month, segment and region where they first occur.
Ids that occur together so share few bitmaps, and these are densely filled.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.functions.exprs import pct, sum_or_zero
from marginlens.functions.filters import ReportFilter
from marginlens.operators.ranking import global_rank
from marginlens.plans.scenario import next_period

DIMENSIONS = ["period", "product_category", "customer_segment", "sales_region"]
MEASURES = ["gross_sales_amount", "net_sales_amount", "quantity_sold", "gross_profit", "contribution_margin"]
# Part of the state under which summaries are stored; raise it when their columns or their meaning change.
LAYOUT = 2
COUNTED = {"order": "order_id", "customer": "customer_id"}


def occurrences(lines: DataFrame) -> DataFrame:
    """Each order and customer (``kind``, ``id``) once per month, category, segment and region."""
    ids = [F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id")) for kind, column in COUNTED.items()]
    return lines.select(*DIMENSIONS, F.inline(F.array(*ids))).where(F.col("id").isNotNull()).distinct()


def number_ids(occurring: DataFrame) -> DataFrame:
    """``kind``, ``id`` and a ``number`` from 1 for every order and every customer."""
    first = F.min(F.struct("period", "customer_segment", "sales_region")).alias("first")
    ids = occurring.groupBy("kind", "id").agg(first)
    ranked = global_rank(ids, [F.col("first"), F.col("id")], "number", "row_number", within=["kind"], as_type="long")
    return ranked.select("kind", "id", "number")


@dataclass(frozen=True)
class Summary:
    """``sums`` of the measures and ``bitmaps`` of the ids, both per month, category, segment and region."""

    sums: DataFrame
    bitmaps: DataFrame

    @classmethod
    def of(cls, lines: DataFrame, occurring: DataFrame, numbers: DataFrame) -> Summary:
        """Summarise line-margin rows, whose ids all have a number."""
        sums = lines.groupBy(*DIMENSIONS).agg(*[F.sum(m).alias(m) for m in MEASURES])
        bitmaps = occurring.join(numbers, ["kind", "id"]).groupBy(
            *DIMENSIONS, "kind", F.bitmap_bucket_number("number").alias("bucket")
        ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
        return cls(sums, bitmaps)

    def where(self, condition: Column) -> Summary:
        return Summary(self.sums.where(condition), self.bitmaps.where(condition))

    def union(self, other: Summary) -> Summary:
        return Summary(self.sums.unionByName(other.sums), self.bitmaps.unionByName(other.bitmaps))


def cut_months(report_filter: ReportFilter) -> list[str]:
    """The months (at most two) of which a date filter takes only a part."""
    start, end = report_filter.bounds()
    cut = []
    if start is not None and start.day > 1:
        cut.append(start.strftime("%Y-%m"))
    if end is not None and end.day < calendar.monthrange(end.year, end.month)[1]:
        cut.append(end.strftime("%Y-%m"))
    return sorted(set(cut))


def slice_of(stored: Summary, numbers: DataFrame, lines: DataFrame, report_filter: ReportFilter) -> Summary:
    """The summary of the lines that pass ``report_filter``.

    Whole months come from ``stored``; only months that the date range cuts are read from ``lines``.
    """
    cut = cut_months(report_filter)
    whole = stored.where(report_filter.month_predicate())
    if not cut:
        return whole
    rest = report_filter.apply(lines).where(F.col("period").isin(cut))
    return whole.where(~F.col("period").isin(cut)).union(Summary.of(rest, occurrences(rest), numbers))


def _distinct(bitmaps: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct orders and customers per ``keys``, from merged bitmaps."""
    merged = bitmaps.groupBy(*keys, "kind", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    found = F.bitmap_count("bits")
    return merged.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "order", found)), F.lit(0)).alias("total_orders"),
        F.coalesce(F.sum(F.when(F.col("kind") == "customer", found)), F.lit(0)).alias("active_customers"),
    )


def _totals(sums: DataFrame, keys: list[str]) -> DataFrame:
    totals = sums.groupBy(*keys).agg(
        sum_or_zero("gross_sales_amount").alias("total_gross_sales"),
        sum_or_zero("net_sales_amount").alias("total_net_sales"),
        sum_or_zero("quantity_sold").alias("total_units"),
        sum_or_zero("gross_profit").alias("total_gross_profit"),
        sum_or_zero("contribution_margin").alias("total_contribution_margin"),
    )
    return totals.withColumns({
        "gross_margin_pct": pct("total_gross_profit", "total_net_sales", default=0),
        "pocket_margin_pct": pct("total_contribution_margin", "total_net_sales", default=0),
    })


def overview_kpis(summary: Summary) -> DataFrame:
    """One row of headline KPIs; zeros when the slice is empty."""
    counts = _distinct(summary.bitmaps, []).select(F.struct("total_orders", "active_customers").alias("counts")).scalar()
    return _totals(summary.sums, []).withColumn("counts", counts).select("*", "counts.*").drop("counts")


def trailing_kpis(summary: Summary, months: int = 12) -> DataFrame:
    """KPIs of the ``months`` months that end with each month of the slice.

    An order or customer counts once in a window, however many of its months it
    occurs in.  Lines without a date belong to no month.
    """
    def windows(frame: DataFrame) -> DataFrame:
        shifts = [next_period(F.col("period"), k) for k in range(months)]
        return frame.where(F.col("period").isNotNull()).select(F.explode(F.array(*shifts)).alias("period"), *frame.drop("period").columns)

    # merge within each month first, so that each month is copied once per window and not once per dimension
    bitmaps = summary.bitmaps.groupBy("period", "kind", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    sums = summary.sums.groupBy("period").agg(*[F.sum(m).alias(m) for m in MEASURES])
    present = summary.sums.select("period").distinct()
    return _totals(windows(sums), ["period"]).join(_distinct(windows(bitmaps), ["period"]), "period").join(
        present, "period", "left_semi"
    )
