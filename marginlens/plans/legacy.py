"""The older unified transaction view and the four cubes built on it.

Unlike the line-margin layer, the legacy view keeps every loaded invoice row
(repeats and returns included), left-joins every lookup, and charges both
rebate and sales commission against gross profit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.functions.exprs import as_double, pct, ratio
from marginlens.plans.semantic import contract_rates


def full_transactions(
    invoice_lines: DataFrame,
    cost_lines: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    sales_reps: DataFrame,
    rebate_programs: DataFrame,
) -> DataFrame:
    """One row per invoice row with calendar, lookups, cost, commission, rebate and margins."""
    cost = cost_lines.select("transaction_id", "material_cost", "labor_cost")
    acct = accounts.select("customer_id", "customer_name", "customer_segment", "sales_region")
    prod = products.select("product_id", "product_name", "product_category", "product_subcategory")
    reps = sales_reps.select("sales_rep_id", "commission_rate")
    rates = contract_rates(rebate_programs).select("customer_id", "rebate_rate")
    joined = (
        invoice_lines.join(cost, "transaction_id", "left")
        .join(acct, "customer_id", "left")
        .join(prod, "product_id", "left")
        .join(reps, "sales_rep_id", "left")
        .join(rates, "customer_id", "left")
    )
    net = F.col("net_sales_amount")
    cogs = F.col("material_cost") + F.col("labor_cost")
    commission = as_double(net * F.col("commission_rate"))
    rebate = as_double(net * F.col("rebate_rate"))
    gross_profit = as_double(net - cogs)
    contribution = gross_profit - rebate - commission
    d = F.col("transaction_date")
    return joined.select(
        "transaction_id", "order_id", "transaction_date",
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        "customer_id", "customer_name", "customer_segment", "sales_region",
        "product_id", "product_name", "product_category", "product_subcategory",
        "quantity_sold",
        as_double("gross_sales_amount").alias("gross_sales_amount"),
        as_double("discount_amount").alias("discount_amount"),
        as_double("returns_amount").alias("returns_amount"),
        as_double("net_sales_amount").alias("net_sales_amount"),
        as_double("material_cost").alias("material_cost"),
        as_double("labor_cost").alias("labor_cost"),
        as_double(cogs).alias("actual_cogs"),
        commission.alias("commission_amount"),
        rebate.alias("rebate_amount"),
        gross_profit.alias("gross_profit"),
        pct(gross_profit, net).alias("gross_margin_pct"),
        contribution.alias("contribution_margin"),
        pct(contribution, net).alias("contribution_margin_pct"),
        ratio("gross_sales_amount", "quantity_sold").alias("realized_unit_price"),
        pct("discount_amount", "gross_sales_amount").alias("discount_pct"),
    )


def monthly_demand(full: DataFrame) -> DataFrame:
    """Monthly cube by category, subcategory, segment and region."""
    grouped = full.groupBy(
        "year", "month", "product_category", "product_subcategory", "customer_segment", "sales_region"
    ).agg(
        F.sum("quantity_sold").alias("total_quantity"),
        F.sum("gross_sales_amount").alias("total_gross_sales"),
        F.sum("discount_amount").alias("total_discount"),
        F.sum("net_sales_amount").alias("total_net_sales"),
        F.sum("gross_profit").alias("total_gross_profit"),
        F.sum("contribution_margin").alias("total_contribution_margin"),
        F.avg("realized_unit_price").alias("avg_unit_price"),
        F.avg("discount_pct").alias("avg_discount_pct"),
    )
    return grouped.select(
        "year", "month", F.format_string("%04d-%02d", "year", "month").alias("year_month"),
        "product_category", "product_subcategory", "customer_segment", "sales_region",
        "total_quantity", "total_gross_sales", "total_discount", "total_net_sales", "total_gross_profit",
        "total_contribution_margin", "avg_unit_price", "avg_discount_pct",
    )


def profit_waterfall(full: DataFrame) -> DataFrame:
    """Quarterly profit waterfall including commissions."""
    return full.groupBy("year", "quarter").agg(
        F.sum("gross_sales_amount").alias("gross_sales"),
        F.sum("discount_amount").alias("discounts"),
        F.sum("returns_amount").alias("returns"),
        F.sum("net_sales_amount").alias("net_sales"),
        F.sum("material_cost").alias("material_cost"),
        F.sum("labor_cost").alias("labor_cost"),
        F.sum("actual_cogs").alias("total_cogs"),
        F.sum("gross_profit").alias("gross_profit"),
        F.sum("rebate_amount").alias("total_rebates"),
        F.sum("commission_amount").alias("total_commissions"),
        F.sum("contribution_margin").alias("contribution_margin"),
    )


def customer_margins(full: DataFrame) -> DataFrame:
    """Per customer: orders, units, sales, cost, profit and pocket margin."""
    grouped = full.groupBy("customer_id", "customer_name", "customer_segment", "sales_region").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity_sold").alias("total_units"),
        F.sum("gross_sales_amount").alias("total_gross_sales"),
        F.sum("net_sales_amount").alias("total_net_sales"),
        F.sum("actual_cogs").alias("total_cogs"),
        F.sum("gross_profit").alias("total_gross_profit"),
        F.sum("contribution_margin").alias("total_contribution_margin"),
    )
    return grouped.select(
        "customer_id", "customer_name", "customer_segment", "sales_region",
        F.col("total_orders").cast("bigint"), "total_units", "total_gross_sales", "total_net_sales",
        "total_cogs", "total_gross_profit", "total_contribution_margin",
        pct("total_contribution_margin", "total_net_sales").alias("pocket_margin_pct"),
    )


def product_margins(full: DataFrame) -> DataFrame:
    """Per product: units, sales, cost, profit, margin, average unit cost and price."""
    unit_cost = F.try_divide(F.col("actual_cogs"), F.when(F.col("quantity_sold") != 0, F.col("quantity_sold")))
    grouped = full.groupBy("product_id", "product_name", "product_category").agg(
        F.sum("quantity_sold").alias("total_units"),
        F.sum("gross_sales_amount").alias("total_gross_sales"),
        F.sum("net_sales_amount").alias("total_net_sales"),
        F.sum("actual_cogs").alias("total_cogs"),
        F.sum("gross_profit").alias("total_gross_profit"),
        F.sum("contribution_margin").alias("total_contribution_margin"),
        F.avg(unit_cost).alias("avg_cost_per_unit"),
        F.avg("realized_unit_price").alias("avg_selling_price"),
    )
    return grouped.select(
        "product_id", "product_name", "product_category", "total_units", "total_gross_sales",
        "total_net_sales", "total_cogs", "total_gross_profit", "total_contribution_margin",
        pct("total_gross_profit", "total_net_sales").alias("gross_margin_pct"),
        "avg_cost_per_unit", "avg_selling_price",
    )
