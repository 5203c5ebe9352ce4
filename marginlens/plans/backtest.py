"""Forecast errors measured from past origins.

For each origin the monthly series are cut off after it before anything is learned
from them, so neither lags, nor the medians that fill gaps, nor the model know what
came later.  The forecasts are then held against the months that followed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.functions.exprs import DEFAULT_AS_OF, month_of
from marginlens.plans import features, forecast
from marginlens.plans import model as models

ORIGINS = 3


def default_origins(monthly: DataFrame, horizon: int, as_of_date: str | dt.date = DEFAULT_AS_OF) -> list[str]:
    """The latest three months that ``horizon`` further months follow up to the month of ``as_of_date``."""
    year, month = (int(part) for part in month_of(as_of_date).split("-"))
    last = year * 12 + month - 1 - horizon
    latest = f"{last // 12:04d}-{last % 12 + 1:02d}"
    found = monthly.where(F.col("period") <= latest).select("period").distinct().orderBy(F.desc("period")).limit(ORIGINS)
    return [r["period"] for r in found.collect()]


def forecast_from(monthly: DataFrame, origin: str, horizon: int, model_type: str = "gbt") -> DataFrame:
    """Units forecast for the months after ``origin`` by a model that knows no later month."""
    known = features.demand_features(monthly.where(F.col("period") <= origin)).persist()
    try:
        model = models.fit(model_type, features.with_split(known, f"{origin}-01"))
        nothing = F.lit(0.0)  # neither the band nor overhead matters here
        latest = features.latest_series_state(known, origin)
        rows = forecast.recursive_forecast(model, latest, nothing, nothing, nothing, horizon)
    finally:
        known.unpersist()
    return rows.select(*features.SERIES, F.lit(origin).alias("origin"), "period", "step", "predicted_units")


def accuracy_by_horizon(forecasts: DataFrame, monthly: DataFrame) -> DataFrame:
    """Errors per step ahead, over all origins; a series without sales in a month sold 0."""
    sold = monthly.groupBy(*features.SERIES, "period").agg(F.sum("quantity_sold").alias("actual"))
    actual = F.coalesce(F.col("actual"), F.lit(0.0))
    error = actual - F.col("predicted_units")
    rows = forecasts.join(sold, [*features.SERIES, "period"], "left").select("step", "predicted_units", actual.alias("actual"), error.alias("error"))
    return rows.groupBy("step").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.sum("actual").alias("actual_units"),
        F.sum("predicted_units").alias("predicted_units"),
        F.avg(F.abs("error")).alias("mae"),
        (F.lit(100.0) * F.try_divide(F.sum(F.abs("error")), F.sum("actual"))).alias("wape"),
        F.percentile("error", 0.05).alias("error_p05"),
        F.percentile("error", 0.95).alias("error_p95"),
    )


def forecast_accuracy(monthly: DataFrame, origins: Sequence[str], horizon: int, model_type: str = "gbt") -> DataFrame:
    """Forecast from every origin and report the errors per step ahead (no rows without an origin).

    The origins are worked on side by side: fitting trees takes many short jobs,
    which alone would leave most of a cluster idle.
    """
    if not origins:
        none = monthly.select(*features.SERIES, "period", F.lit(1).alias("step"), F.lit(0.0).alias("predicted_units"))
        return accuracy_by_horizon(none.limit(0), monthly)
    with ThreadPoolExecutor(len(origins)) as pool:
        frames = list(pool.map(lambda origin: forecast_from(monthly, origin, horizon, model_type), origins))
    return accuracy_by_horizon(reduce(DataFrame.unionByName, frames), monthly)


RECORDED = "version string, published_at timestamp, period string, step int, " + ", ".join(
    [f"{column} string" for column in features.SERIES]
    + [f"{column} double" for column in ("predicted_units", "lower_units", "upper_units")]
)


def track_record(recorded: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each month's sales beside the forecast that was valid at the time.

    ``recorded`` holds the forecasts of all runs (columns of ``RECORDED``).  For a month the
    run counts that was published last before the month ended; what was forecast later,
    with the month's sales known, never does.  A month without such a run keeps its
    sales and has no forecast.  ``unforecast_units`` were sold in series that the run left out.
    """
    month_end = F.add_months(F.to_date(F.concat("period", F.lit("-01"))), 1)
    in_time = recorded.where(F.col("published_at") < month_end)
    valid = in_time.groupBy("period").agg(F.max(F.struct("published_at", "version")).alias("run"))
    rows = in_time.join(valid.select("period", "run.version"), ["period", "version"], "left_semi").withColumn("forecast", F.lit(True))
    sold = monthly.groupBy(*features.SERIES, "period").agg(F.sum("quantity_sold").cast("double").alias("actual"))
    both = rows.join(sold, [*features.SERIES, "period"], "full_outer")
    closed = both.join(sold.select("period").distinct(), "period", "left_semi")
    actual, ahead = F.coalesce(F.col("actual"), F.lit(0.0)), F.col("forecast")
    error = F.sum(F.when(ahead, F.abs(actual - F.col("predicted_units"))))
    inside = actual.between(F.col("lower_units"), F.col("upper_units")).cast("double")
    return closed.groupBy("period").agg(
        F.max("published_at").alias("published_at"),
        F.max("step").alias("months_ahead"),
        F.count("forecast").alias("series_forecast"),
        F.sum(actual).alias("actual_units"),
        F.sum("predicted_units").alias("predicted_units"),
        F.sum(F.when(ahead.isNull(), actual).otherwise(0.0)).alias("unforecast_units"),
        (F.lit(100.0) * F.try_divide(error, F.sum(F.when(ahead, actual)))).alias("wape"),
        (F.lit(100.0) * F.avg(F.when(ahead, inside))).alias("within_band_pct"),
    )
