"""Monthly income statement, revenue reconciliation and recommended profit actions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.functions.exprs import pct, period_key, ratio, sum_or_zero

WATERFALL = [
    "gross_sales", "discounts", "returns", "net_sales", "material_cost", "labor_cost", "gross_profit",
    "freight_cost", "rebates", "contribution_margin",
]


def monthly_profitability_pack(waterfall: DataFrame, overhead_pools: DataFrame, opex_entries: DataFrame) -> DataFrame:
    """One income statement per month that has sales, an overhead pool or an operating expense.

    Each source is summed per month first, so the three are stacked, not joined;
    a source without rows for a month counts as 0.
    """
    pools = overhead_pools.groupBy(period_key("month").alias("period")).agg(
        F.sum("overhead_pool_usd").cast("double").alias("overhead")
    )
    expenses = opex_entries.groupBy(period_key("expense_date").alias("period")).agg(
        F.sum("expense_amount").cast("double").alias("operating_expense")
    )
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [waterfall, pools, expenses])
    amounts = [*WATERFALL, "overhead", "operating_expense"]
    months = stacked.groupBy("period").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in amounts])
    net_margin = F.col("contribution_margin") - F.col("overhead")
    profit = net_margin - F.col("operating_expense")
    return months.select(
        "period", *WATERFALL, "overhead", net_margin.alias("net_margin"), "operating_expense",
        profit.alias("operating_profit"), pct(profit, "net_sales").alias("operating_margin_pct"),
    )


def revenue_reconciliation(
    invoice_lines: DataFrame, clean: DataFrame, products: DataFrame, accounts: DataFrame, cost_lines: DataFrame
) -> DataFrame:
    """Lines, units and dollars per month and reason for leaving reported revenue, tying to the lines as loaded.

    Clean lines are classified by the lookup they miss.  What the clean lines
    leave of the other lines of a month was loaded repeatedly, so repeats are a
    difference of monthly sums and no row has to find its copies.
    """

    def sums(lines: DataFrame, sign: int) -> DataFrame:
        return lines.groupBy(period_key("transaction_date").alias("period"), "reason").agg(
            (F.count(F.lit(1)) * sign).alias("line_count"),
            (F.coalesce(F.sum("quantity_sold"), F.lit(0.0)) * sign).alias("quantity"),
            (F.coalesce(F.sum("net_sales_amount"), F.lit(0)) * sign).cast("decimal(28,2)").alias("net_sales"),
        )

    quantity = F.col("quantity_sold")
    loaded = invoice_lines.withColumn(
        "reason", F.when(quantity < 0, "return").when(quantity == 0, "no_quantity").otherwise("repeated_load")
    )
    kept = clean.select("transaction_id", "transaction_date", "product_id", "customer_id", "quantity_sold", "net_sales_amount")
    for lookup, key in ((products, "product_id"), (accounts, "customer_id"), (cost_lines, "transaction_id")):
        kept = kept.join(lookup.select(key).distinct().withColumn(f"_has_{key}", F.lit(True)), key, "left")
    reason = (
        F.when(F.col("_has_product_id").isNull(), "no_product")
        .when(F.col("_has_customer_id").isNull(), "no_customer")
        .when(F.col("_has_transaction_id").isNull(), "no_cost")
        .otherwise("reported")
    )
    classified = sums(kept.withColumn("reason", reason), 1)
    not_repeated = classified.withColumns(
        {"reason": F.lit("repeated_load"), **{c: -F.col(c) for c in ("line_count", "quantity", "net_sales")}}
    )
    return (
        sums(loaded, 1).union(classified).union(not_repeated).groupBy("period", "reason")
        .agg(
            F.sum("line_count").alias("line_count"), F.sum("quantity").alias("quantity"),
            F.sum("net_sales").cast("decimal(28,2)").alias("net_sales"),
        )
        .where("line_count > 0")
    )


def profit_actions(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customers and products that earn too little, the action to consider and the shortfall to recover.

    Customers sell at the company's gross margin or better, yet contribute less
    than the company's share; products lose money before or after overhead.
    Every row is a proposal that waits for approval.
    """
    company = customers.agg(
        (F.sum("gross_profit") / F.sum("net_revenue")).alias("gross"),
        (F.sum("contribution") / F.sum("net_revenue")).alias("contribution"),
    )
    net, contribution = F.col("net_revenue"), F.col("contribution")
    shortfall = net * company.select("contribution").scalar() - contribution
    weak_customers = customers.where(
        (net != 0)
        & (F.try_divide(F.col("gross_profit"), net) >= company.select("gross").scalar())
        & (F.try_divide(contribution, net) < company.select("contribution").scalar())
    ).select(
        F.lit("customer").alias("entity_type"), F.col("customer_id").alias("entity_id"),
        F.when(F.col("rebates") >= shortfall, "renegotiate_rebate").otherwise("reprice").alias("action"),
        net.alias("net_revenue"), shortfall.alias("shortfall"), F.lit(False).alias("depends_on_basis"),
    )
    by_units, by_hours = contribution - F.col("oh_units"), contribution - F.col("oh_hours")
    worst, best = F.least(by_units, by_hours), F.greatest(by_units, by_hours)  # both ignore nulls
    loses = contribution < 0
    weak_products = products.where((net != 0) & (loses | (worst < 0))).select(
        F.lit("product").alias("entity_type"), F.col("product_id").alias("entity_id"),
        F.when(loses, "discontinue").otherwise("reprice").alias("action"),
        net.alias("net_revenue"), F.when(loses, -contribution).otherwise(-worst).alias("shortfall"),
        (~loses & (best >= 0)).alias("depends_on_basis"),
    )
    return weak_customers.union(weak_products).select(
        "entity_type", "entity_id", "action", "net_revenue", "shortfall",
        pct(F.col("shortfall"), "net_revenue").alias("shortfall_pct"), "depends_on_basis",
        F.lit("pending").alias("status"),
    )


def customer_net_margin(
    customer_profitability: DataFrame, lines: DataFrame, cost_lines: DataFrame, overhead_pools: DataFrame
) -> DataFrame:
    """Per customer, contribution less the plant overhead that its orders caused, under both allocation bases.

    Each cost row bears its share of the pool of its plant and production month.  Only
    cost rows of a customer's own lines count for it; what others bear stays with
    the plant.  Scrap cost is part of contribution already and only shown.
    """
    place = ["plant_id", "period"]
    hours = F.coalesce(F.col("machine_hours"), F.lit(0.0))
    costs = cost_lines.select(
        "transaction_id", "plant_id", period_key("production_date").alias("period"),
        F.col("units_produced").cast("double").alias("units"), hours.alias("hours"),
        ((F.col("material_cost") + F.col("labor_cost")).cast("double") * F.col("scrap_rate").cast("double")).alias("scrap"),
    )
    pools = overhead_pools.groupBy("plant_id", period_key("month").alias("period")).agg(
        F.sum("overhead_pool_usd").cast("double").alias("pool")
    )
    # a pool's rate per unit and per hour: one row per plant and month
    rates = costs.groupBy(*place).agg(F.sum("units").alias("all_units"), F.sum("hours").alias("all_hours")).join(pools, place)
    rates = rates.select(
        *place,
        F.coalesce(ratio("pool", "all_units"), F.lit(0.0)).alias("per_unit"),
        F.coalesce(ratio("pool", "all_hours"), F.lit(0.0)).alias("per_hour"),
    )
    borne = lines.select("transaction_id", "customer_id").join(costs, "transaction_id").join(rates, place, "left")
    sums = borne.groupBy("customer_id").agg(
        sum_or_zero("scrap").alias("scrap_cost"),
        sum_or_zero(F.col("units") * F.col("per_unit")).alias("oh_units"),
        sum_or_zero(F.col("hours") * F.col("per_hour")).alias("oh_hours"),
    )
    own = customer_profitability.select("customer_id", "net_revenue", "contribution").join(sums, "customer_id", "left")
    own = own.fillna(0.0, ["scrap_cost", "oh_units", "oh_hours"])
    own = own.withColumns({f"net_margin_{b}": F.col("contribution") - F.col(f"oh_{b}") for b in ("units", "hours")})
    return own.select(
        "customer_id", "net_revenue", "contribution", "scrap_cost", "oh_units", "oh_hours", "net_margin_units",
        "net_margin_hours", pct("net_margin_units", "net_revenue").alias("net_margin_pct_units"),
        pct("net_margin_hours", "net_revenue").alias("net_margin_pct_hours"),
    )
