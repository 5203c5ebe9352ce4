"""Quantile forecasts and backtests: proof on held-out months, and nothing known from the future."""

from __future__ import annotations

import pytest
from marginlens.plans import backtest
from tests.conftest import table_dir


@pytest.fixture(scope="module")
def folder():
    return table_dir("sf0.01")  # 723 held-out rows; the smaller tables hold too few to judge a band by


def test_default_origins_leave_room_for_the_horizon(spark):
    months = spark.createDataFrame([(p,) for p in ("2024-10", "2025-02", "2025-05", "2025-06", "2025-07", "2027-01")], "period string")
    assert backtest.default_origins(months, 6) == ["2025-06", "2025-05", "2025-02"]
    assert backtest.default_origins(months, 6, "2025-05-31") == ["2024-10"]
    assert backtest.default_origins(months, 60) == []


def test_errors_per_step(spark):
    key = ["P", "S", "R"]
    forecasts = spark.createDataFrame(
        [(*key, "2025-02", 1, 10.0), ("Q", "S", "R", "2025-02", 1, 4.0), (*key, "2025-03", 2, 10.0), ("Q", "S", "R", "2025-03", 2, 0.0)],
        "product_id string, customer_segment string, sales_region string, period string, step int, predicted_units double",
    )
    sold = spark.createDataFrame([(*key, "2025-02", 16.0)], "product_id string, customer_segment string, sales_region string, period string, quantity_sold double")
    first, second = backtest.accuracy_by_horizon(forecasts, sold).orderBy("step").collect()
    assert (first.forecasts, first.actual_units, first.predicted_units, first.mae, first.wape) == (2, 16.0, 14.0, 5.0, 62.5)
    assert (first.error_p05, first.error_p95) == (pytest.approx(-3.5), pytest.approx(5.5))
    assert second.actual_units == 0 and second.wape is None and second.mae == 5.0
