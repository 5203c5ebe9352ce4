"""Scenario economics: per-series P&L under levers, overhead, break-even and CVP.

Given predicted units per series, every financial figure is a column
expression; overhead (one monthly pool) is shared in proportion to units or
machine hours over all series of the same month.  The naive scenario uses
the rolling three-month mean as its forecast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.operators.regression import ols_columns

# Guard added to the overhead denominators (no division by zero, negligible otherwise).
OVERHEAD_EPSILON = 1e-8
MAX_DISCOUNT_PCT = 50.0
CVP_POINTS = 25
CVP_MIN_RANGE = 10000
BREAK_EVEN_MIN_MARGIN = 0.001


@dataclass(frozen=True)
class Levers:
    """Commercial and cost levers, all in percent; the price change may also be a column."""

    price_delta_pct: float | Column = 0.0
    discount_delta_pct: float = 0.0
    demand_shock_pct: float = 0.0
    material_inflation_pct: float = 0.0
    labor_shift_pct: float = 0.0

    def shock(self) -> Column:
        return F.lit(1.0 + self.demand_shock_pct / 100.0)


def next_period(period: Column, months: int | Column = 1) -> Column:
    """'yyyy-MM' shifted forward by ``months``."""
    start = F.to_date(F.concat(period, F.lit("-01")))
    return F.date_format(F.add_months(start, months), "yyyy-MM")


def economics(frame: DataFrame, units: Column, levers: Levers) -> DataFrame:
    """Add price, sales, cost, rebate, contribution and hours for ``units`` per row.

    Price moves from the series' own realised price (never compounding);
    the discount rate is clipped to 0-50 %, and gross sales are net sales
    grossed up by it.
    """
    price = F.col("realized_unit_price") * (1 + levers.price_delta_pct / 100.0)
    disc = F.least(F.greatest(F.col("discount_pct") + levers.discount_delta_pct, F.lit(0.0)), F.lit(MAX_DISCOUNT_PCT))
    net = F.col("units") * F.col("price")
    gross = F.col("net_sales") / F.least(F.greatest(1 - F.col("_disc") / 100.0, F.lit(0.1)), F.lit(1.0))
    material = F.col("units") * F.col("material_cost_per_unit") * (1 + levers.material_inflation_pct / 100.0)
    labor = F.col("units") * F.col("labor_cost_per_unit") * (1 + levers.labor_shift_pct / 100.0)
    out = frame.withColumn("units", units).withColumn("price", price).withColumn("_disc", disc)
    out = out.withColumn("net_sales", net).withColumn("gross_sales", gross)
    out = out.withColumn("discount_amount", F.col("gross_sales") - F.col("net_sales"))
    out = out.withColumn("cogs", material + labor)
    out = out.withColumn("freight", F.col("units") * F.col("freight_cost_per_unit"))
    out = out.withColumn("rebate", F.col("net_sales") * F.col("rebate_rate"))
    out = out.withColumn(
        "contribution_margin", F.col("net_sales") - F.col("cogs") - F.col("freight") - F.col("rebate")
    )
    return out.withColumn("machine_hours", F.col("units") * F.col("machine_hours_per_unit")).drop("_disc")


def allocate_overhead(frame: DataFrame, pool: Column, within: list[str] | None = None) -> DataFrame:
    """Share the monthly pool by units and by hours over all rows (of each ``within`` group).

    With no group, the totals are scalar subqueries; with groups (forecast
    steps), a window per step whose size is the number of active series.
    """
    if within:
        w = Window.partitionBy(*within)
        total_units = F.sum("units").over(w)
        total_hours = F.sum("machine_hours").over(w)
    else:
        total_units = frame.select(F.sum("units")).scalar()
        total_hours = frame.select(F.sum("machine_hours")).scalar()
    out = frame.withColumn("oh_units", pool * F.col("units") / (total_units + OVERHEAD_EPSILON))
    out = out.withColumn("oh_hours", pool * F.col("machine_hours") / (total_hours + OVERHEAD_EPSILON))
    out = out.withColumn("net_margin_units", F.col("contribution_margin") - F.col("oh_units"))
    return out.withColumn("net_margin_hours", F.col("contribution_margin") - F.col("oh_hours"))


def scenario_naive(latest: DataFrame, pool: Column, levers: Levers = Levers()) -> DataFrame:
    """One-month P&L per active series with units = rolling mean x demand shock."""
    units = F.greatest(F.lit(0.0), F.col("rolling_mean_3m") * levers.shock())
    frame = latest.withColumn("period", next_period(F.col("period")))
    rows = allocate_overhead(economics(frame, units, levers), pool)
    return rows.select(
        "product_id", "customer_segment", "sales_region", "product_category", "period", "units", "price",
        "net_sales", "gross_sales", "discount_amount", "cogs", "freight", "rebate", "contribution_margin",
        "machine_hours", "oh_units", "oh_hours", "net_margin_units", "net_margin_hours",
    )


def break_even_fields(q: Column, p: Column, v: Column, f: Column) -> list[Column]:
    """Unit economics and break-even columns from units Q, price P, variable cost v, fixed F."""
    cm = p - v
    ok = cm > BREAK_EVEN_MIN_MARGIN
    be_units = F.when(ok, f / cm).otherwise(F.lit(0.0))
    return [
        q.alias("units"),
        p.alias("avg_price_per_unit"),
        v.alias("avg_var_cost_per_unit"),
        f.alias("fixed_overhead"),
        cm.alias("cm_per_unit"),
        F.when(p > 0, F.lit(100.0) * cm / p).otherwise(F.lit(0.0)).alias("cm_ratio_pct"),
        be_units.alias("break_even_units"),
        F.when(ok, be_units * p).otherwise(F.lit(0.0)).alias("break_even_revenue"),
        F.when(ok, q - be_units).otherwise(F.lit(0.0)).alias("margin_of_safety_units"),
        F.when(ok, F.lit(100.0) * (q - be_units) / q).otherwise(F.lit(0.0)).alias("margin_of_safety_pct"),
    ]


def cvp_break_even(scenario: DataFrame, basis: str = "units") -> DataFrame:
    """Break-even of a scenario frame (one row, unrounded)."""
    oh = "oh_hours" if "hour" in basis.lower() else "oh_units"
    sums = scenario.agg(
        F.sum("units").alias("_u"), F.sum("net_sales").alias("_n"),
        F.sum(F.col("cogs") + F.col("freight") + F.col("rebate")).alias("_var"),
        F.sum(oh).alias("_f"),
    )
    q = F.greatest(F.coalesce(F.col("_u"), F.lit(0.0)), F.lit(1.0))
    p = F.coalesce(F.col("_n"), F.lit(0.0)) / q
    v = F.coalesce(F.col("_var"), F.lit(0.0)) / q
    f = F.coalesce(F.col("_f"), F.lit(0.0))
    return sums.select(*break_even_fields(q, p, v, f))


def cvp_curve(break_even: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Twenty-five (units, revenue, cost, profit) points from 0 to the curve range.

    ``keep`` names break-even columns to repeat on every point.  The range is
    rounded to six decimals before its fraction is cut off: sums that lie on a
    whole number would otherwise fall to either side of it, run by run.
    """
    top = F.floor(F.round(F.greatest(
        F.lit(1.5) * F.col("units"), F.lit(1.3) * F.col("break_even_units"), F.lit(float(CVP_MIN_RANGE))
    ), 6))
    points = break_even.select(
        "*", top.alias("_max"), F.explode(F.sequence(F.lit(0), F.lit(CVP_POINTS - 1))).alias("point")
    )
    q = F.col("point") * F.col("_max") / (CVP_POINTS - 1)
    revenue = q * F.col("avg_price_per_unit")
    total_cost = F.col("fixed_overhead") + q * F.col("avg_var_cost_per_unit")
    return points.select(
        F.col("point").cast("int"), q.alias("units"), revenue.alias("revenue"), total_cost.alias("total_cost"),
        F.col("fixed_overhead").alias("fixed_cost"), (revenue - total_cost).alias("net_profit"),
        *(keep or []),
    )


def profit_trend(waterfall: DataFrame, overhead_pools: DataFrame) -> DataFrame:
    """Least-squares trend of monthly contribution and of net (after overhead) over time."""
    pools = overhead_pools.groupBy(F.date_format("month", "yyyy-MM").alias("period")).agg(
        F.sum("overhead_pool_usd").cast("double").alias("_pool")
    )
    t = (F.row_number().over(Window.orderBy("period")) - 1).cast("double")
    rows = waterfall.select("period", "contribution_margin").join(pools, "period", "left").select(
        t.alias("t"), F.col("contribution_margin").alias("cm"),
        (F.col("contribution_margin") - F.coalesce(F.col("_pool"), F.lit(0.0))).alias("net"),
    )
    fit = rows.agg(
        F.count(F.lit(1)).alias("periods"),
        *ols_columns(F.col("cm"), F.col("t"), "cm_"),
        *ols_columns(F.col("net"), F.col("t"), "net_"),
    )
    enough = F.col("periods") >= 2
    return fit.select(
        F.col("periods").cast("bigint"),
        F.when(enough, F.col("cm_slope")).alias("cm_slope"),
        F.when(enough, F.col("cm_r2")).alias("cm_r2"),
        F.when(enough, F.col("net_slope")).alias("net_slope"),
        F.when(enough, F.col("net_r2")).alias("net_r2"),
    )


def forecast_timeline(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """Actual units per period, then the forecast period, bridged at the last actual month."""
    last = history.select(F.max("period")).scalar()
    actual = history.select(
        "period", F.col("quantity_sold").alias("actual_units"),
        F.when(F.col("period") == last, F.col("quantity_sold")).alias("forecast_units"),
        F.lit(False).alias("is_forecast"),
    )
    ahead = forecast.groupBy("period").agg(F.sum("units").alias("forecast_units")).select(
        "period", F.lit(None).cast("double").alias("actual_units"), "forecast_units",
        F.lit(True).alias("is_forecast"),
    )
    return actual.unionByName(ahead)
