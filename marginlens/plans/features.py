"""Monthly demand series and the model's feature frame.

A series is (product_id, customer_segment, sales_region) ordered by period.
Lags and rolling statistics count rows, not calendar months.  All windows
are partitioned by series, and a series holds one row per month, so no
window partition grows with the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions.exprs import DEFAULT_AS_OF, month_of, ratio
from marginlens.functions.filters import ReportFilter

SERIES = ["product_id", "customer_segment", "sales_region"]
SUMMED = [
    ("quantity_sold", "quantity_sold"),
    ("gross_sales", "gross_sales_amount"),
    ("discount_amount", "discount_amount"),
    ("net_sales", "net_sales_amount"),
    ("material_cost", "material_cost"),
    ("labor_cost", "labor_cost"),
    ("machine_hours", "machine_hours"),
    ("freight_cost", "freight_cost"),
    ("rebate_amount", "rebate_amount"),
]
# Defaults for unit rates a series lacks (per unit, and rebate as share of net).
UNIT_RATE_DEFAULTS = {
    "material_cost_per_unit": 0.02,
    "labor_cost_per_unit": 0.01,
    "machine_hours_per_unit": 0.0001,
    "freight_cost_per_unit": 0.005,
    "rebate_rate": 0.03,
}
LAG_COLUMNS = ["lag_1_volume", "lag_2_volume", "lag_3_volume", "rolling_mean_3m"]
VALIDATION_PERIODS = 3
MIN_PERIODS_FOR_HOLDOUT = 4


def monthly_demand(lines: DataFrame) -> DataFrame:
    """Per period and series: sums and per-unit price, discount and cost rates.

    The lines go to their series once; the sums and the windows of
    :func:`demand_features` then find all rows of a series in one place.
    """
    needed = lines.select(
        "period", "product_category", "product_name", "unit_weight_g", "cube_index", *SERIES, *[src for _, src in SUMMED]
    )
    grouped = needed.repartition(*[F.col(c) for c in SERIES]).groupBy(
        "period", "product_category", "product_id", "product_name", "unit_weight_g", "cube_index",
        "customer_segment", "sales_region",
    ).agg(*[F.sum(src).cast("double").alias(out) for out, src in SUMMED])
    month = F.substring("period", 6, 2).cast("int")
    return grouped.select(
        "period", "product_category", "product_id", "product_name", "unit_weight_g", "cube_index",
        "customer_segment", "sales_region",
        F.substring("period", 1, 4).cast("int").alias("year"),
        month.alias("month"),
        (F.floor((month - 1) / 3) + 1).cast("int").alias("quarter"),
        *[out for out, _ in SUMMED],
        ratio("net_sales", "quantity_sold").alias("realized_unit_price"),
        (F.lit(100.0) * ratio("discount_amount", "gross_sales")).alias("discount_pct"),
        ratio("material_cost", "quantity_sold").alias("material_cost_per_unit"),
        ratio("labor_cost", "quantity_sold").alias("labor_cost_per_unit"),
        ratio("machine_hours", "quantity_sold").alias("machine_hours_per_unit"),
        ratio("freight_cost", "quantity_sold").alias("freight_cost_per_unit"),
        ratio("rebate_amount", "net_sales").alias("rebate_rate"),
    )


def demand_features(monthly: DataFrame) -> DataFrame:
    """Lags, rolling mean / std of the previous three rows, imputation and rate defaults."""
    order = Window.partitionBy(*SERIES).orderBy("period")
    previous3 = order.rowsBetween(-3, -1)
    q = F.col("quantity_sold")
    raw = monthly.select(
        "*",
        F.lag(q, 1).over(order).alias("lag_1_volume"),
        F.lag(q, 2).over(order).alias("lag_2_volume"),
        F.lag(q, 3).over(order).alias("lag_3_volume"),
        F.avg(q).over(previous3).alias("rolling_mean_3m"),
        F.stddev_samp(q).over(previous3).alias("rolling_std_3m"),
    )
    category_median = monthly.groupBy("product_category").agg(F.median("quantity_sold").alias("_cat_median"))
    overall_median = monthly.select(F.median("quantity_sold")).scalar()
    with_median = raw.join(F.broadcast(category_median), "product_category", "left")
    fill = F.coalesce(F.col("_cat_median"), overall_median)
    columns: list[Column] = []
    for name in monthly.columns:
        if name in UNIT_RATE_DEFAULTS:
            columns.append(F.coalesce(F.col(name), F.lit(UNIT_RATE_DEFAULTS[name])).alias(name))
        else:
            columns.append(F.col(name))
    columns += [F.coalesce(F.col(c), fill).alias(c) for c in LAG_COLUMNS]
    columns.append(F.coalesce(F.col("rolling_std_3m"), F.lit(0.0)).alias("rolling_std_3m"))
    return with_median.select(*columns)


def period_roles(periods: DataFrame, as_of_date: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """(period, split) of every period.

    Of more than four periods up to the month of ``as_of_date``, the latest three
    are held out ('valid'), and so is every stray later one; the rest is 'train'.
    With fewer, all are 'both'.  The distinct period list is bounded by the
    calendar, so one ordered window over it is cheap.
    """
    real = F.col("period") <= month_of(as_of_date)
    latest_first = Window.orderBy(F.desc("period"))
    ranked = periods.select("period").distinct().select(
        "period",
        F.count_if(real).over(latest_first).alias("_recent"),
        F.count_if(real).over(Window.partitionBy()).alias("_n"),
    )
    split = (
        F.when(F.col("_n") <= MIN_PERIODS_FOR_HOLDOUT, F.lit("both"))
        .when(F.col("_recent") <= VALIDATION_PERIODS, F.lit("valid"))
        .otherwise(F.lit("train"))
    )
    return ranked.select("period", split.alias("split"))


def with_split(features: DataFrame, as_of_date: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Feature rows with their split column."""
    return features.join(F.broadcast(period_roles(features, as_of_date)), "period", "inner")


def train_valid_split(features: DataFrame, as_of_date: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Series key, period and split of every feature row."""
    return with_split(features, as_of_date).select(*SERIES, "period", "split")


def history_series(monthly: DataFrame, report_filter: ReportFilter | None = None) -> DataFrame:
    """Per period: units, net and gross sales of the (optionally filtered) series."""
    rows = (report_filter or ReportFilter()).dimensions_only().apply(monthly)
    return rows.groupBy("period").agg(
        F.sum("quantity_sold").alias("quantity_sold"),
        F.sum("net_sales").alias("net_sales"),
        F.sum("gross_sales").alias("gross_sales"),
    )


def latest_series_state(
    features: DataFrame, origin: str | None = None, as_of_date: str | dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Feature rows of every series active in the origin period.

    The origin is ``origin`` if given, else the latest period up to the month of ``as_of_date``.
    """
    if origin is None:
        origin = features.where(F.col("period") <= month_of(as_of_date)).select(F.max("period")).first()[0]
    return features.filter(F.col("period") == F.lit(origin).cast("string"))
