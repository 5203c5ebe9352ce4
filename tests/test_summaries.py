"""KPIs from monthly summaries equal those counted from the lines."""

from __future__ import annotations

import pytest
from marginlens.plans import  summaries

SLICES = [
    {},
    {"categories": ["Deli Tubs", "Flat Lids"], "segments": "SMB"},
    {"start_date": "2024-03-01", "end_date": "2025-02-28"},
    {"start_date": "2024-03-10", "end_date": "2024-06-05", "regions": ["West", "South"]},
    {"start_date": "2024-03-10", "end_date": "2024-03-20"},
    {"start_date": "2024-03-20", "end_date": "2024-03-10"},
    {"categories": ["No such category"]},
]


def test_bitmaps_hold_ids_beyond_the_first(spark):
    # 40,000 made-up orders of one customer, each in two months, fill more than one bitmap
    lines = spark.range(80_000).selectExpr(
        "concat('2024-0', 1 + id % 2) AS period", "'a' AS product_category", "'b' AS customer_segment", "'c' AS sales_region",
        "cast(id div 2 AS string) AS order_id", "'x' AS customer_id",
        *[f"1.0D AS {measure}" for measure in summaries.MEASURES],
    )
    occurring = summaries.occurrences(lines)
    summary = summaries.Summary.of(lines, occurring, summaries.number_ids(occurring))
    row = summaries.overview_kpis(summary).first()
    assert (row["total_orders"], row["active_customers"], row["total_units"]) == (40_000, 1, 80_000.0)
