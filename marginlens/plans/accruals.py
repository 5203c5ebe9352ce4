"""Cost-driver checks, accruals and master-data derivations.

These re-derive booked figures from their drivers (standard material cost,
cube-driven freight), accrue rebates and commissions per month, index
material prices, roll production up by month and re-tier customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions.exprs import as_double, month_start
from marginlens.operators.ranking import global_rank
from marginlens.plans.semantic import contract_rates, order_freight

# Freight billed per unit of cube (order cube * rate = expected freight).
FREIGHT_RATE_PER_CUBE = 0.085
# Customer tiers by revenue rank: the first 12 % are Enterprise, up to 45 % Mid-Market.
ENTERPRISE_SHARE = 0.12
MID_MARKET_SHARE = 0.45
# Monthly overhead used when no overhead pools exist.
DEFAULT_MONTHLY_POOL = 75432.0


def standard_cost_check(cost_lines: DataFrame, products: DataFrame, material_prices: DataFrame) -> DataFrame:
    """Booked material cost and kilograms against price list and product weight."""
    prices = material_prices.select(
        F.col("material").alias("material_id"), F.col("month").alias("_month"), "cost_per_kg"
    ).dropDuplicates(["material_id", "_month"])
    weights = products.select("product_id", "unit_weight_g")
    joined = (
        cost_lines.withColumn("_month", month_start("production_date"))
        .join(prices, ["material_id", "_month"], "left")
        .join(weights, "product_id", "left")
    )
    price = as_double("cost_per_kg")
    standard = F.col("material_kg") * price
    expected_kg = F.col("units_produced") * F.col("unit_weight_g") / 1000.0
    return joined.select(
        "transaction_id", "product_id", "material_id",
        price.alias("price_per_kg"),
        standard.alias("standard_material_cost"),
        as_double("material_cost").alias("material_cost"),
        (as_double("material_cost") - standard).alias("material_variance"),
        expected_kg.alias("expected_kg"),
        (F.col("material_kg") - expected_kg).alias("kg_variance"),
    )


def order_freight_check(clean_lines: DataFrame, products: DataFrame, shipments: DataFrame) -> DataFrame:
    """Expected cube-driven freight per order against the freight billed (over clean lines)."""
    lines = clean_lines.join(
        products.select("product_id", "unit_weight_g", "cube_index"), "product_id", "inner"
    )
    cube = F.col("quantity_sold") * F.col("unit_weight_g") / 1000.0 * F.col("cube_index")
    orders = lines.groupBy("order_id").agg(F.sum(cube).alias("order_cube"))
    joined = orders.join(order_freight(shipments), "order_id", "left")
    expected = F.col("order_cube") * FREIGHT_RATE_PER_CUBE
    billed = as_double("order_freight")
    return joined.select(
        "order_id", "order_cube", expected.alias("expected_freight"), billed.alias("billed_freight"),
        F.coalesce(F.col("shipment_rows"), F.lit(0)).cast("bigint").alias("shipment_rows"),
        (billed - expected).alias("difference"),
    )


def rebate_accrual(clean_lines: DataFrame, rebate_programs: DataFrame) -> DataFrame:
    """Monthly rebate accrual per customer with a contract (over clean lines)."""
    monthly = clean_lines.groupBy(
        "customer_id", month_start("transaction_date").alias("period")
    ).agg(F.sum("net_sales_amount").alias("_net"))
    joined = monthly.join(contract_rates(rebate_programs), "customer_id", "inner")
    return joined.select(
        "customer_id", "period", as_double("_net").alias("net_sales"),
        as_double("rebate_rate").alias("rebate_rate"),
        F.round(F.col("_net") * F.col("rebate_rate"), 2).cast("double").alias("rebate_amount"),
        "rebate_program_id",
    )


def commission_accrual(clean_lines: DataFrame, sales_reps: DataFrame) -> DataFrame:
    """Monthly commission accrual per known sales representative (over clean lines)."""
    monthly = clean_lines.filter(F.col("sales_rep_id").isNotNull()).groupBy(
        "sales_rep_id", month_start("transaction_date").alias("period")
    ).agg(F.sum("net_sales_amount").alias("_net"))
    rates = sales_reps.select("sales_rep_id", "commission_rate").dropDuplicates(["sales_rep_id"])
    joined = monthly.join(rates, "sales_rep_id", "inner")
    return joined.select(
        "sales_rep_id", "period", as_double("_net").alias("net_sales"),
        as_double("commission_rate").alias("commission_rate"),
        F.round(F.col("_net") * F.col("commission_rate"), 2).cast("double").alias("commission_amount"),
    )


def material_price_index(material_prices: DataFrame) -> DataFrame:
    """Index to the first month and month-over-month change, per material.

    One window per material over its months; the month count is bounded by
    the calendar.
    """
    w = Window.partitionBy("material").orderBy("month")
    first = Window.partitionBy("material").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    cost = as_double("cost_per_kg")
    with_prev = material_prices.select(
        "material", "month", cost.alias("cost_per_kg"),
        F.first(cost).over(first).alias("_base"),
        F.lag("month").over(w).alias("previous_month"),
        F.lag(cost).over(w).alias("_prev"),
    )
    return with_prev.select(
        "material", "month", "cost_per_kg",
        (F.lit(100.0) * F.try_divide(F.col("cost_per_kg"), F.col("_base"))).alias("index_value"),
        "previous_month",
        (F.lit(100.0) * (F.try_divide(F.col("cost_per_kg"), F.col("_prev")) - 1)).alias("mom_change_pct"),
    )


def production_rollup(cost_lines: DataFrame) -> DataFrame:
    """Monthly production per product and plant."""
    return cost_lines.groupBy(
        month_start("production_date").alias("month"), "product_id", "plant_id"
    ).agg(
        F.count(F.lit(1)).alias("cost_rows"),
        F.sum("units_produced").cast("bigint").alias("units_produced"),
        F.sum("material_kg").alias("material_kg"),
        F.sum("machine_hours").alias("machine_hours"),
        F.sum("material_cost").cast("double").alias("material_cost"),
        F.sum("labor_cost").cast("double").alias("labor_cost"),
    )


def customer_tiering(clean_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Re-tier every account by revenue rank (over clean lines) and flag segment changes."""
    revenue = clean_lines.groupBy("customer_id").agg(
        F.sum("net_sales_amount").alias("_net")
    )
    rows = accounts.select("customer_id", "customer_segment").join(revenue, "customer_id", "left").select(
        "customer_id", "customer_segment", F.coalesce(as_double("_net"), F.lit(0.0)).alias("net_revenue")
    )
    ranked = global_rank(
        rows, [F.desc("net_revenue"), F.asc("customer_id")], out="_rn", method="row_number"
    )
    n = accounts.select(F.count(F.lit(1))).scalar()
    i = (F.col("_rn") - 1).cast("bigint")
    tier = (
        F.when(i < F.lit(ENTERPRISE_SHARE) * n, F.lit("Enterprise"))
        .when(i < F.lit(MID_MARKET_SHARE) * n, F.lit("Mid-Market"))
        .otherwise(F.lit("SMB"))
    )
    return ranked.select(
        "customer_id", "net_revenue", i.alias("position"), tier.alias("tier"), "customer_segment",
        (tier != F.col("customer_segment")).alias("segment_changed"),
    )


def monthly_overhead_pool(overhead_pools: DataFrame) -> DataFrame:
    """Average total pool per month (the fixed cost of scenarios) and the month count."""
    agg = overhead_pools.agg(
        F.sum("overhead_pool_usd").alias("_total"), F.count_distinct("month").alias("months")
    )
    return agg.select(
        F.coalesce(F.try_divide(as_double("_total"), F.col("months")), F.lit(DEFAULT_MONTHLY_POOL)).alias("monthly_pool"),
        F.col("months").cast("bigint"),
    )


def opex_to_revenue(opex_entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly operating expense per function against that month's net revenue.

    Revenue is the line-margin net sales of the month; expense_share_pct is
    NULL for months without sales.  Flags functions whose spend drifts away
    from the revenue they support.
    """
    revenue = lines.groupBy("period").agg(F.sum("net_sales_amount").alias("net_revenue"))
    spend = opex_entries.groupBy(
        F.date_format("expense_date", "yyyy-MM").alias("period"), "expense_function"
    ).agg(F.sum("expense_amount").cast("double").alias("expense"))
    joined = spend.join(revenue, "period", "left")
    return joined.select(
        "period", "expense_function", "expense", "net_revenue",
        (F.lit(100.0) * F.try_divide(F.col("expense"), F.col("net_revenue"))).alias("expense_share_pct"),
    )


def overhead_pool_gaps(cost_lines: DataFrame, overhead_pools: DataFrame) -> DataFrame:
    """Plant-months with production but no overhead pool, whose overhead is never allocated."""
    produced = cost_lines.groupBy("plant_id", F.date_format("production_date", "yyyy-MM").alias("period")).agg(
        F.count(F.lit(1)).alias("cost_rows"),
        F.sum("units_produced").cast("bigint").alias("units_produced"),
        F.sum("machine_hours").alias("machine_hours"),
    )
    pools = overhead_pools.select("plant_id", F.date_format("month", "yyyy-MM").alias("period")).distinct()
    return produced.join(pools, ["plant_id", "period"], "left_anti")
