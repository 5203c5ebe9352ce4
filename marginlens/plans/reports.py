"""Filtered report queries over the line-margin layer.

Every function takes the (already filtered) wide line-margin frame, or the
frames it needs, and returns a small aggregate.  Aggregations use partial
(map-side) buffers, so a slice of any size shuffles only group-sized data.
Global shares and totals are taken over the aggregated rows, whose count is
bounded by a dimension's cardinality (regions, categories, months).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions.exprs import monday_week_label, pct, ratio, sum_or_zero
from marginlens.operators.ranking import global_rank
from marginlens.operators.regression import ols_columns

# Elasticity used when too few points (or no price spread) support a fit.
FALLBACK_ELASTICITY = -1.24
# A fit needs more than this many points.
MIN_ELASTICITY_POINTS = 10
ELASTICITY_SAMPLE_SIZE = 500


def overview_kpis(lines: DataFrame) -> DataFrame:
    """One row of headline KPIs; zeros when the slice is empty.

    Orders and customers are counted by narrow distinct aggregates (scalar
    subqueries) instead of a multi-distinct aggregate that would expand
    every line once per distinct column.
    """
    orders, _ = _distinct_ids(lines, "order_id")
    customers, _ = _distinct_ids(lines, "customer_id")
    agg = lines.agg(
        sum_or_zero("gross_sales_amount").alias("total_gross_sales"),
        sum_or_zero("net_sales_amount").alias("total_net_sales"),
        sum_or_zero("quantity_sold").alias("total_units"),
        sum_or_zero("gross_profit").alias("total_gross_profit"),
        sum_or_zero("contribution_margin").alias("total_contribution_margin"),
    ).select("*", orders.alias("total_orders"), customers.alias("active_customers"))
    return agg.select(
        "total_gross_sales", "total_net_sales", "total_units", "total_gross_profit",
        "total_contribution_margin",
        pct("total_gross_profit", "total_net_sales", default=0).alias("gross_margin_pct"),
        pct("total_contribution_margin", "total_net_sales", default=0).alias("pocket_margin_pct"),
        F.col("total_orders").cast("bigint"), F.col("active_customers").cast("bigint"),
    )


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Per month: net sales, gross profit, contribution and units."""
    return lines.groupBy(F.col("period").alias("year_month")).agg(
        sum_or_zero("net_sales_amount").alias("net_sales"),
        sum_or_zero("gross_profit").alias("gross_profit"),
        sum_or_zero("contribution_margin").alias("contribution_margin"),
        sum_or_zero("quantity_sold").alias("quantity_sold"),
    )


def regional_share(lines: DataFrame) -> DataFrame:
    """Per sales region: net sales, units and share of the slice's net sales."""
    by_region = lines.groupBy("sales_region").agg(
        F.sum("net_sales_amount").alias("net_sales"),
        F.sum("quantity_sold").alias("quantity_sold"),
    )
    total = F.sum("net_sales").over(Window.partitionBy())
    return by_region.select(
        "sales_region", "net_sales", "quantity_sold", pct("net_sales", total).alias("share_pct")
    )


def _top_five(grouped: DataFrame, order: list[Column], columns: list[str | Column]) -> DataFrame:
    top = grouped.orderBy(*order).limit(5)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy().orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), *columns)


def top_products(lines: DataFrame) -> DataFrame:
    """Five product names with the highest net sales (same-named products merge)."""
    grouped = lines.groupBy("product_name", "product_category").agg(
        F.sum("quantity_sold").alias("units_sold"),
        sum_or_zero("net_sales_amount").alias("net_sales"),
        sum_or_zero("gross_profit").alias("gross_profit"),
    ).withColumn("gross_margin_pct", pct("gross_profit", "net_sales", default=0))
    order = [F.desc("net_sales"), F.asc("product_name"), F.asc("product_category")]
    return _top_five(
        grouped, order,
        ["product_name", "product_category", "units_sold", "net_sales", "gross_profit", "gross_margin_pct"],
    )


def top_customers(lines: DataFrame) -> DataFrame:
    """Five customer names with the highest net sales (exactly equal names merge)."""
    grouped = lines.groupBy("customer_name", "customer_segment").agg(
        sum_or_zero("net_sales_amount").alias("net_sales"),
        sum_or_zero("contribution_margin").alias("contribution_margin"),
    ).withColumn("pocket_margin_pct", pct("contribution_margin", "net_sales", default=0))
    order = [F.desc("net_sales"), F.asc("customer_name"), F.asc("customer_segment")]
    return _top_five(
        grouped, order,
        ["customer_name", "customer_segment", "net_sales", "contribution_margin", "pocket_margin_pct"],
    )


TIME_GRAINS = {
    "monthly": lambda: F.col("period"),
    "weekly": lambda: monday_week_label("transaction_date"),
    "daily": lambda: F.date_format("transaction_date", "yyyy-MM-dd"),
}


def demand_trend(lines: DataFrame, grain: str = "monthly") -> DataFrame:
    """Units, realised price and net sales per time period and category."""
    period = TIME_GRAINS[grain.lower()]()
    grouped = lines.groupBy(period.alias("time_period"), "product_category").agg(
        F.sum("quantity_sold").alias("total_units"),
        F.sum("net_sales_amount").alias("net_sales"),
    )
    return grouped.select(
        "time_period", "product_category", "total_units",
        F.coalesce(ratio("net_sales", "total_units"), F.lit(0.0)).alias("avg_unit_price"),
        "net_sales",
    )


def demand_trend_pivot(lines: DataFrame, categories: list[str], grain: str = "monthly") -> DataFrame:
    """Units per time period with one column per category (alphabetical), zeros where none sold.

    ``categories`` fixes the output columns (pass the product master's
    categories), so the plan needs no extra job to discover them.
    """
    period = TIME_GRAINS[grain.lower()]()
    pivoted = (
        lines.groupBy(period.alias("time_period"))
        .pivot("product_category", sorted(categories))
        .agg(F.sum("quantity_sold"))
    )
    return pivoted.na.fill(0.0, subset=sorted(categories))


def seasonality(lines: DataFrame) -> DataFrame:
    """Units and net sales per calendar month, all years pooled."""
    return lines.groupBy(
        F.month("transaction_date").alias("month_num"),
        F.date_format("transaction_date", "MMMM").alias("month_name"),
    ).agg(
        F.sum("quantity_sold").alias("total_units"),
        F.sum("net_sales_amount").alias("net_sales"),
    ).select(F.col("month_num").cast("int"), "month_name", "total_units", "net_sales")


def segment_share(lines: DataFrame) -> DataFrame:
    """Units and net sales per customer segment and type."""
    return lines.groupBy("customer_segment", "customer_type").agg(
        F.sum("quantity_sold").alias("total_units"),
        F.sum("net_sales_amount").alias("net_sales"),
    )


def _elasticity_xy(lines: DataFrame) -> DataFrame:
    """x = ln(realised price floored at 0.01), y = ln(quantity floored at 1); NULL for non-points.

    Realised price is net over quantity of the same line, so quantity sits on
    both sides and the slope is biased toward -1; the report keeps that
    definition on purpose.
    """
    point = (F.col("quantity_sold") > 0) & (F.col("net_sales_amount") > 0)
    price = F.try_divide(F.col("net_sales_amount"), F.col("quantity_sold"))
    x = F.when(point, F.ln(F.greatest(price, F.lit(0.01))))
    y = F.when(point, F.ln(F.greatest(F.col("quantity_sold"), F.lit(1.0))))
    return lines.select("product_category", x.alias("x"), y.alias("y"))


def _elasticity_fields(fit: DataFrame, groups: list[str]) -> DataFrame:
    usable = (F.col("n") > MIN_ELASTICITY_POINTS) & F.col("slope").isNotNull()
    elasticity = F.when(usable, F.col("slope")).otherwise(F.lit(FALLBACK_ELASTICITY))
    return fit.select(
        *groups,
        F.col("n").cast("bigint").alias("n_points"),
        elasticity.alias("elasticity"),
        F.when(usable, F.col("r2")).alias("r_squared"),
        (elasticity < -1).alias("is_elastic"),
    )


def price_elasticity(lines: DataFrame) -> DataFrame:
    """Log-log elasticity over all points of the slice (one row)."""
    fit = _elasticity_xy(lines).agg(*ols_columns(F.col("y"), F.col("x")))
    return _elasticity_fields(fit, [])


def elasticity_by_category(lines: DataFrame) -> DataFrame:
    """Log-log elasticity per product category."""
    fit = _elasticity_xy(lines).groupBy("product_category").agg(*ols_columns(F.col("y"), F.col("x")))
    return _elasticity_fields(fit, ["product_category"])


def elasticity_points(lines: DataFrame, size: int = ELASTICITY_SAMPLE_SIZE) -> DataFrame:
    """The chart sample: the ``size`` points with the smallest transaction ids."""
    points = lines.filter((F.col("quantity_sold") > 0) & (F.col("net_sales_amount") > 0))
    sample = points.orderBy("transaction_id").limit(size)
    return sample.select(
        "transaction_id", "product_category",
        ratio("net_sales_amount", "quantity_sold").alias("realized_unit_price"),
        "quantity_sold",
        ratio("discount_amount", "gross_sales_amount").alias("discount_rate"),
    )


# (step, bar name, source total, sign, kind) of the gross-to-contribution bridge.
WATERFALL_BARS = [
    (1, "Gross Sales", "gross", 1, "relative"),
    (2, "Discounts", "discounts", -1, "relative"),
    (3, "Returns", "returns", -1, "relative"),
    (4, "Net Sales", "net", 1, "total"),
    (5, "Material Cost", "material", -1, "relative"),
    (6, "Labor Cost", "labor", -1, "relative"),
    (7, "Gross Profit", "gross_profit", 1, "total"),
    (8, "Freight (Cube)", "freight", -1, "relative"),
    (9, "Rebates", "rebates", -1, "relative"),
    (10, "Contribution Margin", "contribution", 1, "total"),
]


def waterfall_items(lines: DataFrame) -> DataFrame:
    """Ten signed bars from gross sales to contribution margin."""
    totals = lines.agg(
        sum_or_zero("gross_sales_amount").alias("gross"),
        sum_or_zero("discount_amount").alias("discounts"),
        sum_or_zero("returns_amount").alias("returns"),
        sum_or_zero("net_sales_amount").alias("net"),
        sum_or_zero("material_cost").alias("material"),
        sum_or_zero("labor_cost").alias("labor"),
        sum_or_zero("gross_profit").alias("gross_profit"),
        sum_or_zero("freight_cost").alias("freight"),
        sum_or_zero("rebate_amount").alias("rebates"),
        sum_or_zero("contribution_margin").alias("contribution"),
    )
    bars = F.array(*[
        F.struct(
            F.lit(step).alias("step"), F.lit(name).alias("name"),
            (F.lit(float(sign)) * F.col(source)).alias("amount"), F.lit(kind).alias("kind"),
        )
        for step, name, source, sign, kind in WATERFALL_BARS
    ])
    return totals.select(F.inline(bars))


def overhead_sensitivity(net_margin_by_basis: DataFrame) -> DataFrame:
    """Net margin per category under units- and hours-based overhead (no report filter)."""
    grouped = net_margin_by_basis.groupBy("product_category").agg(
        sum_or_zero("net_revenue").alias("net_revenue"),
        sum_or_zero("contribution").alias("contribution"),
        sum_or_zero("oh_units").alias("oh_units"),
        sum_or_zero("oh_hours").alias("oh_hours"),
    )
    return grouped.select(
        "product_category", "net_revenue", "contribution", "oh_units", "oh_hours",
        pct(F.col("contribution") - F.col("oh_units"), "net_revenue", default=0).alias("net_margin_units_basis"),
        pct(F.col("contribution") - F.col("oh_hours"), "net_revenue", default=0).alias("net_margin_hours_basis"),
    )


def cost_shares(lines: DataFrame) -> DataFrame:
    """Three rows: direct material, direct labor and outbound freight, with shares."""
    totals = lines.agg(
        sum_or_zero("material_cost").alias("m"),
        sum_or_zero("labor_cost").alias("l"),
        sum_or_zero("freight_cost").alias("f"),
    )
    whole = F.col("m") + F.col("l") + F.col("f")
    rows = F.array(
        F.struct(F.lit("Direct Material Cost").alias("name"), F.col("m").alias("value")),
        F.struct(F.lit("Direct Labor Cost").alias("name"), F.col("l").alias("value")),
        F.struct(F.lit("Freight Cost (Outbound)").alias("name"), F.col("f").alias("value")),
    )
    exploded = totals.select(F.explode(rows).alias("r"), whole.alias("whole"))
    return exploded.select("r.name", "r.value", pct("r.value", "whole").alias("share_pct"))


def customer_matrix(lines: DataFrame) -> DataFrame:
    """Per customer name and segment: units, net sales, gross and pocket margin."""
    grouped = lines.groupBy("customer_name", "customer_segment").agg(
        F.sum("quantity_sold").alias("total_units"),
        sum_or_zero("net_sales_amount").alias("net_sales"),
        sum_or_zero("gross_profit").alias("gp"),
        sum_or_zero("contribution_margin").alias("cm"),
    )
    return grouped.filter(F.col("total_units") > 0).select(
        "customer_name", "customer_segment", "total_units", "net_sales",
        pct("gp", "net_sales", default=0).alias("gross_margin_pct"),
        pct("cm", "net_sales", default=0).alias("pocket_margin_pct"),
    )


def sku_margins(lines: DataFrame) -> DataFrame:
    """Per product name, subcategory and category: units, revenue, direct cost and margins."""
    grouped = lines.groupBy("product_name", "product_category", "product_subcategory").agg(
        F.sum("quantity_sold").alias("units_sold"),
        sum_or_zero("net_sales_amount").alias("net_revenue"),
        (sum_or_zero("material_cost") + sum_or_zero("labor_cost")).alias("direct_cogs"),
        sum_or_zero("gross_profit").alias("gross_profit"),
        sum_or_zero("contribution_margin").alias("contribution_margin"),
    )
    return grouped.select(
        "product_name", "product_category", "product_subcategory", "units_sold", "net_revenue",
        "direct_cogs", "gross_profit",
        pct("gross_profit", "net_revenue", default=0).alias("gross_margin_pct"),
        "contribution_margin",
        pct("contribution_margin", "net_revenue", default=0).alias("pocket_margin_pct"),
    )


def _expense_window(opex: DataFrame, lines: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Expenses dated within [start, end]; a missing bound is the sales history's first/last date."""
    lo = F.lit(start_date).cast("date") if start_date else lines.select(F.min("transaction_date")).scalar()
    hi = F.lit(end_date).cast("date") if end_date else lines.select(F.max("transaction_date")).scalar()
    return opex.filter((F.col("expense_date") >= lo) & (F.col("expense_date") <= hi))


def opex_detail(opex: DataFrame, lines: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Operating expense per function, cost centre and GL account in the date range."""
    return _expense_window(opex, lines, start_date, end_date).groupBy(
        "expense_function", "cost_center", "gl_account"
    ).agg(F.sum("expense_amount").cast("double").alias("total_expense"))


def opex_by_function(opex: DataFrame, lines: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Operating expense per function in the date range."""
    return _expense_window(opex, lines, start_date, end_date).groupBy("expense_function").agg(
        F.sum("expense_amount").cast("double").alias("total_expense")
    )


def budget_by_profit_center(budgets: DataFrame, profit_centers: DataFrame) -> DataFrame:
    """Total plan per profit centre over all periods, with its name and business unit."""
    totals = budgets.groupBy("profit_center").agg(
        F.sum("budget_revenue").cast("double").alias("total_budget_revenue"),
        F.sum("budget_cost").cast("double").alias("total_budget_cost"),
        F.sum("budget_profit").cast("double").alias("total_budget_profit"),
        F.sum("forecast_revenue").cast("double").alias("total_forecast_revenue"),
    )
    names = profit_centers.select(
        F.col("profit_center_id").alias("profit_center"),
        F.col("profit_center_name").alias("pc_name"),
        F.col("business_unit").alias("pc_unit"),
    )
    joined = totals.join(names, "profit_center", "left")
    return joined.select(
        "profit_center",
        F.coalesce("pc_name", "profit_center").alias("profit_center_name"),
        F.coalesce("pc_unit", F.lit("Corporate")).alias("business_unit"),
        "total_budget_revenue", "total_budget_cost", "total_budget_profit", "total_forecast_revenue",
    )


def allocation_rank_flip(net_margin_by_basis: DataFrame) -> DataFrame:
    """Each SKU's rank under units-based vs hours-based overhead, and the change."""
    both = net_margin_by_basis.filter(
        F.col("net_margin_pct_units_basis").isNotNull() & F.col("net_margin_pct_hours_basis").isNotNull()
    ).select("product_id", "product_name", "net_margin_pct_units_basis", "net_margin_pct_hours_basis")
    ranked = global_rank(both, [F.desc("net_margin_pct_units_basis")], out="rank_units")
    ranked = global_rank(ranked, [F.desc("net_margin_pct_hours_basis")], out="rank_hours")
    change = (F.col("rank_hours") - F.col("rank_units")).cast("int")
    return ranked.select(
        "product_id", "product_name", "net_margin_pct_units_basis", "net_margin_pct_hours_basis",
        "rank_units", "rank_hours", change.alias("rank_change"), (change != 0).alias("flipped"),
    )


def cost_to_serve(lines: DataFrame) -> DataFrame:
    """Freight and rebate per dollar of net revenue, per product category."""
    grouped = lines.groupBy("product_category").agg(
        F.sum("net_sales_amount").alias("net_revenue"),
        F.sum("freight_cost").alias("freight"),
        F.sum("rebate_amount").alias("rebates"),
    )
    return grouped.select(
        "product_category", "net_revenue", "freight", "rebates",
        ratio("freight", "net_revenue").alias("freight_per_revenue_dollar"),
        ratio("rebates", "net_revenue").alias("rebate_per_revenue_dollar"),
    )


def customer_cost_to_serve(lines: DataFrame) -> DataFrame:
    """Freight and rebate per dollar of net revenue, per customer (with its segment and region).

    The customer-level companion of the category cost-to-serve report: it
    shows which accounts eat their margin in logistics and rebates.
    """
    grouped = lines.groupBy("customer_id", "customer_name", "customer_segment", "sales_region").agg(
        F.sum("net_sales_amount").alias("net_revenue"),
        F.sum("freight_cost").alias("freight"),
        F.sum("rebate_amount").alias("rebates"),
        F.count_distinct("order_id").alias("orders"),
    )
    return grouped.select(
        "customer_id", "customer_name", "customer_segment", "sales_region", "net_revenue", "freight", "rebates",
        F.col("orders").cast("bigint"),
        ratio("freight", "net_revenue").alias("freight_per_revenue_dollar"),
        ratio("rebates", "net_revenue").alias("rebate_per_revenue_dollar"),
        ratio(F.coalesce(F.col("freight"), F.lit(0.0)) + F.col("rebates"), "net_revenue").alias(
            "cost_to_serve_per_revenue_dollar"
        ),
    )


def rebate_trap(customer_prof: DataFrame, rebate_contracts: DataFrame) -> DataFrame:
    """Customers ranked by gross vs contribution margin; negative pocket margin flagged."""
    rows = customer_prof.filter(
        F.col("gross_margin_pct").isNotNull() & F.col("contribution_margin_pct").isNotNull()
    ).select("customer_id", "customer_name", "gross_margin_pct", "contribution_margin_pct")
    rows = rows.join(rebate_contracts.select("customer_id", "rebate_rate"), "customer_id", "left")
    ranked = global_rank(rows, [F.desc("gross_margin_pct")], out="gross_rank")
    ranked = global_rank(ranked, [F.desc("contribution_margin_pct")], out="net_rank")
    return ranked.select(
        "customer_id", "customer_name", "gross_margin_pct", "contribution_margin_pct",
        F.coalesce(F.col("rebate_rate").cast("double"), F.lit(0.0)).alias("rebate_rate"),
        "gross_rank", "net_rank", (F.col("net_rank") - F.col("gross_rank")).cast("int").alias("rank_gap"),
        (F.col("contribution_margin_pct") < 0).alias("negative_pocket"),
    )


def filter_date_bounds(lines: DataFrame) -> DataFrame:
    """Earliest and latest transaction date of the report rows."""
    return lines.agg(F.min("transaction_date").alias("min_date"), F.max("transaction_date").alias("max_date"))


def filter_options(lines: DataFrame) -> DataFrame:
    """Distinct category, segment and region values with their sorted position."""
    stacked = lines.select(
        F.explode(F.array(
            F.struct(F.lit("category").alias("dimension"), F.col("product_category").alias("value")),
            F.struct(F.lit("segment").alias("dimension"), F.col("customer_segment").alias("value")),
            F.struct(F.lit("region").alias("dimension"), F.col("sales_region").alias("value")),
        )).alias("o")
    ).select("o.dimension", "o.value")
    distinct = stacked.filter(F.col("value").isNotNull()).distinct()
    position = F.row_number().over(Window.partitionBy("dimension").orderBy("value"))
    return distinct.withColumn("position", position.cast("int"))


def calendar_dimension(invoice_lines: DataFrame) -> DataFrame:
    """Daily calendar from the first of the earliest sales month to the latest sale."""
    bounds = invoice_lines.agg(
        F.trunc(F.min("transaction_date"), "month").alias("lo"), F.max("transaction_date").alias("hi")
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    d = F.col("date")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("date"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("week"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.month(d).alias("fiscal_period"),
        F.quarter(d).alias("fiscal_quarter"),
        F.year(d).alias("fiscal_year"),
    )


def _distinct_ids(frame: DataFrame, key: str, known: DataFrame | None = None) -> tuple[Column, Column | None]:
    """(count of distinct non-null ``key`` values, count of those present in ``known``) as scalars.

    Each count is its own single-column aggregate: the partial aggregate
    drops repeats map-side, so only distinct ids are shuffled.
    """
    ids = frame.select(key).filter(F.col(key).isNotNull()).distinct()
    total = ids.select(F.count(F.lit(1))).scalar()
    if known is None:
        return total, None
    found = ids.join(known.select(key).distinct(), key, "left_semi").select(F.count(F.lit(1))).scalar()
    return total, found


def dataset_summary(invoice_lines: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    """One row: line, order, customer and product counts, totals and the date range.

    Distinct counts are separate narrow aggregates rather than one
    multi-distinct aggregate, which would expand every row once per distinct
    column before aggregating.
    """
    orders, _ = _distinct_ids(invoice_lines, "order_id")
    customers, known_customers = _distinct_ids(invoice_lines, "customer_id", accounts)
    products_seen, known_products = _distinct_ids(invoice_lines, "product_id", products)
    totals = invoice_lines.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity_sold").cast("double").alias("total_quantity"),
        F.sum("gross_sales_amount").cast("double").alias("total_gross_sales"),
        F.sum("net_sales_amount").cast("double").alias("total_net_sales"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    return totals.select(
        "line_count",
        orders.alias("order_count"),
        customers.alias("customer_count"),
        products_seen.alias("product_count"),
        known_customers.alias("known_customer_count"),
        known_products.alias("known_product_count"),
        "total_quantity", "total_gross_sales", "total_net_sales", "first_date", "last_date",
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its lower-case name and row count (repeats included)."""
    frames = [
        frame.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.lower()).alias("table_name"), "row_count"
        )
        for name, frame in tables.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
