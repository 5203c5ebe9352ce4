"""Demand features and the naive scenario against DuckDB SQL, plus hand-worked fixtures."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F
from marginlens.plans import features, scenario
from marginlens.plans import features_sql as sql


MONTHLY_SCHEMA = (
    "period string, product_category string, product_id string, product_name string, unit_weight_g double, "
    "cube_index double, customer_segment string, sales_region string, year int, month int, quarter int, "
    "quantity_sold double, gross_sales double, discount_amount double, net_sales double, material_cost double, "
    "labor_cost double, machine_hours double, freight_cost double, rebate_amount double, "
    "realized_unit_price double, discount_pct double, material_cost_per_unit double, labor_cost_per_unit double, "
    "machine_hours_per_unit double, freight_cost_per_unit double, rebate_rate double"
)


def test_sums_and_windows_share_one_shuffle(spark):
    columns = "period string, product_category string, product_name string, unit_weight_g double, cube_index double"
    names = features.SERIES + ["note"]
    schema = ", ".join([columns, *(f"{c} string" for c in names), *(f"{src} double" for _, src in features.SUMMED)])
    rows = [("2024-01", "cat", "n", 1.0, 1.0, "P1", "S", "R", "", *[2.0] * 9), ("2024-02", "cat", "n", 1.0, 1.0, "P1", "S", "R", "", *[3.0] * 9)]
    monthly = features.monthly_demand(spark.createDataFrame(rows, schema))
    lags = features.demand_features(monthly).select("period", "lag_1_volume").orderBy("period")
    plan = features.demand_features(monthly)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(product_id" in plan and "hashpartitioning(period" not in plan
    assert [r.lag_1_volume for r in lags.collect()] == [2.5, 2.0]


def test_lags_and_rolling_by_row(spark):
    # one series, a missing month between rows 2 and 3 creates no gap row
    qty = [41.0, 31.0, 17.0, 1.0]
    periods = ["2024-01", "2024-02", "2024-04", "2024-05"]
    rows = [
        (p, "cat", "P1", "n", 1.0, 1.0, "S", "R", 2024, int(p[-2:]), 1, v, 1.0, 0.0, 1.0, 0.0, 0.0, None,
         0.0, 0.0, 1.0, 0.0, None, None, None, None, None)
        for p, v in zip(periods, qty)
    ]
    out = features.demand_features(spark.createDataFrame(rows, MONTHLY_SCHEMA)).orderBy("period").collect()
    # category median of 41, 31, 17, 1 is 24
    assert [r.lag_1_volume for r in out] == [24.0, 41.0, 31.0, 17.0]
    assert [r.lag_3_volume for r in out] == [24.0, 24.0, 24.0, 41.0]
    assert [r.rolling_mean_3m for r in out] == pytest.approx([24.0, 41.0, 36.0, 29.666667], rel=1e-6)
    assert [r.rolling_std_3m for r in out] == pytest.approx([0.0, 0.0, 7.071068, 12.055427], rel=1e-6)
    assert out[0].material_cost_per_unit == 0.02 and out[0].rebate_rate == 0.03


def test_break_even_and_curve_fixture(spark):
    frame = spark.createDataFrame(
        [(10000.0, 12000.0, 5000.0, 700.0, 300.0, 3000.0, 0.0)],
        "units double, net_sales double, cogs double, freight double, rebate double, oh_units double, oh_hours double",
    )
    be = scenario.cvp_break_even(frame).collect()[0]
    assert be.avg_price_per_unit == pytest.approx(1.2)
    assert be.cm_per_unit == pytest.approx(0.6)
    assert be.cm_ratio_pct == pytest.approx(50.0)
    assert be.break_even_units == pytest.approx(5000.0)
    assert be.break_even_revenue == pytest.approx(6000.0)
    assert be.margin_of_safety_pct == pytest.approx(50.0)
    curve = scenario.cvp_curve(scenario.cvp_break_even(frame)).orderBy("point").collect()
    assert len(curve) == 25 and curve[-1].units == pytest.approx(15000.0)
    at_be = [c for c in curve if c.units == pytest.approx(5000.0)]
    assert at_be and at_be[0].net_profit == pytest.approx(0.0, abs=1e-6)
    flat = spark.createDataFrame([(100.0, 100.0, 100.0, 0.0, 0.0, 50.0, 0.0)], frame.schema)
    zero = scenario.cvp_break_even(flat).collect()[0]
    assert zero.break_even_units == 0.0 and zero.margin_of_safety_pct == 0.0


def test_week_label_rule(spark):
    from marginlens.functions.exprs import monday_week_label

    frame = spark.createDataFrame(
        [("2025-01-01",), ("2025-01-05",), ("2025-01-06",), ("2024-01-01",)], "d string"
    ).select(F.to_date("d").alias("d"))
    got = [r[0] for r in frame.select(monday_week_label("d")).collect()]
    assert got == ["2025-W00", "2025-W00", "2025-W01", "2024-W01"]


def feature_row(period, product="P1", units=5.0):
    return (period, "cat", product, "n", 1.0, 1.0, "S", "R", int(period[:4]), int(period[-2:]), 1, units, 1.0, 0.0, 1.0, 0.0,
            0.0, None, 0.0, 0.0, 1.0, 0.0, None, None, None, None, None)


STRAY = ["2025-08", "2025-09", "2025-10", "2025-11", "2025-12", "2026-09", "2027-02"]


@pytest.mark.parametrize("noise", [-1e-9, 0.0, 1e-9])
def test_curve_does_not_depend_on_rounding_noise(spark, noise):
    fields = spark.createDataFrame([(20000.0 + noise, 1.0, 0.5, 10.0, 0.0)],
                                   "units double, avg_price_per_unit double, avg_var_cost_per_unit double, "
                                   "fixed_overhead double, break_even_units double")
    assert max(r.units for r in scenario.cvp_curve(fields).collect()) == 30000.0
