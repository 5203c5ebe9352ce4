"""Sales held against the forecasts of earlier runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from marginlens.plans import backtest, features


def test_only_the_last_forecast_made_in_time_counts(spark):
    # made-up runs: b replaces a for May, c knows May's sales already
    names = [c.strip().split(" ")[0] for c in backtest.RECORDED.split(",")]

    def row(version, day, period, step, product, units):
        series = {"product_id": product, **dict.fromkeys(set(features.SERIES) - {"product_id"}, "x")}
        rest = {"version": version, "published_at": dt.datetime.fromisoformat(day), "period": period, "step": step,
                "predicted_units": units, "lower_units": units - 2, "upper_units": units + 2}
        return tuple((series | rest)[n] for n in names)

    runs = [
        row("a", "2025-04-02", "2025-05", 2, "p", 1.0), row("a", "2025-04-02", "2025-06", 3, "p", 20.0),
        row("b", "2025-05-03", "2025-05", 1, "p", 9.0), row("b", "2025-05-03", "2025-05", 1, "idle", 2.0),
        row("c", "2025-06-01", "2025-05", 1, "p", 10.0), row("c", "2025-06-01", "2025-07", 3, "p", 5.0),
    ]
    sold = [("2025-04", "p", 4.0), ("2025-05", "p", 10.0), ("2025-05", "new", 5.0), ("2025-06", "p", 25.0)]
    monthly = spark.createDataFrame(sold, "period string, product_id string, quantity_sold double")
    monthly = monthly.withColumns({c: F.lit("x") for c in features.SERIES if c != "product_id"})
    found = {r["period"]: r for r in backtest.track_record(spark.createDataFrame(runs, backtest.RECORDED), monthly).collect()}
    assert set(found) == {"2025-04", "2025-05", "2025-06"}
    assert (found["2025-04"]["series_forecast"], found["2025-04"]["predicted_units"], found["2025-04"]["actual_units"]) == (0, None, 4.0)
    may = found["2025-05"]
    assert (may["months_ahead"], may["series_forecast"], may["actual_units"], may["unforecast_units"]) == (1, 2, 15.0, 5.0)
    assert (may["predicted_units"], may["wape"], may["within_band_pct"]) == (11.0, pytest.approx(30.0), 100.0)
    assert (found["2025-06"]["months_ahead"], found["2025-06"]["within_band_pct"]) == (3, 0.0)
