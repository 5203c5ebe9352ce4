"""Overhead allocation and budget comparison on a few rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from marginlens.plans import semantic

JAN, FEB = dt.date(2024, 1, 9), dt.date(2024, 2, 9)


@pytest.fixture(scope="module")
def allocated(spark):
    lines = spark.createDataFrame(
        [("p1", "A", JAN, 30, 1.0), ("p1", "A", JAN, 10, None), ("p2", "A", JAN, 60, 3.0), ("p1", "A", FEB, 5, 2.0), ("p3", "B", JAN, 7, 1.0)],
        "product_id string, plant_id string, production_date date, units_produced long, machine_hours double",
    )
    pools = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "A", 1000.0), (dt.date(2024, 2, 1), "A", 80.0)], "month date, plant_id string, overhead_pool_usd double"
    )
    return semantic.overhead_allocated(lines, pools)


def test_pool_is_shared_by_units_and_by_hours(allocated):
    found = {(r[0], r[2]): (r[3], r[4]) for r in allocated.collect()}
    # January: 40 and 60 of 100 units, 1 and 3 of 4 hours; plant B has no pool
    assert found == {("p1", "2024-01"): (400.0, 250.0), ("p2", "2024-01"): (600.0, 750.0), ("p1", "2024-02"): (80.0, 80.0)}


def test_net_margin_after_overhead(spark, allocated):
    products = spark.createDataFrame(
        [("p1", "one", "c", 2000.0, 680.0), ("p2", "two", "c", 0.0, 10.0), ("p9", "none", "c", 1.0, 1.0)],
        "product_id string, product_name string, product_category string, net_revenue double, contribution double",
    )
    found = {r["product_id"]: r for r in semantic.sku_net_margin_by_basis(products, allocated).collect()}
    assert set(found) == {"p1", "p2"}
    assert (found["p1"]["net_margin_pct_units_basis"], found["p1"]["net_margin_pct_hours_basis"]) == (10.0, 17.5)
    assert found["p2"]["net_margin_pct_units_basis"] is None


def test_budget_against_actual(spark):
    sales = spark.createDataFrame(
        [("bu1", "2024-01", 70.0, 20.0), ("bu1", "2024-01", 50.0, 10.0), ("bu2", "2024-01", 5.0, 1.0), (None, "2024-01", 9.0, 9.0)],
        "business_unit string, period string, net_sales_amount double, gross_profit double",
    )
    centres = spark.createDataFrame([("bu1", "pc1"), ("bu2", "pc2"), (None, "pc3")], "business_unit string, profit_center_id string")
    plans = spark.createDataFrame(
        [("pc1", 2024, 1, 60.0, 1.0, 5.0), ("pc1", 2024, 1, 40.0, 1.0, 5.0), ("pc3", 2024, 2, 8.0, 1.0, 2.0)],
        "profit_center string, fiscal_year int, fiscal_period int, budget_revenue double, forecast_revenue double, budget_profit double",
    )
    found = {(r[0], r[1]): r for r in semantic.budget_vs_actual(sales, centres, plans).collect()}
    assert set(found) == {("pc1", "2024-01"), ("pc2", "2024-01"), ("pc3", "2024-02")}
    first = found["pc1", "2024-01"]  # two revisions of the plan add up
    assert (first["budget_revenue"], first["actual_revenue"], first["revenue_variance"], first["revenue_variance_pct"]) == (100, 120, 20, 20)
    assert found["pc2", "2024-01"]["revenue_variance"] is None and found["pc3", "2024-02"]["actual_revenue"] is None
