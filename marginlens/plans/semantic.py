"""The semantic margin layer: clean lines, line margin and the views over it.

Line margin is the centre of the engine.  Per clean invoice line it carries
gross sales down to contribution margin:

* clean lines: positive quantity, one row per invoice line (the smallest
  transaction id), repeated loads collapsed;
* cube = quantity * unit weight (kg) * cube index; each order's freight bill
  is spread over its lines by cube share;
* rebate = net sales * the customer's contract rate (0 without contract);
* gross profit = net - material - labor; contribution = gross profit -
  freight - rebate, NULL when the order has no freight bill.

Plan shape: the dedup is a partial aggregate on invoice_line_id; products and
accounts (with their contract rates) are broadcast up to a documented number of
rows, so that the lines are not moved again for each lookup;
cost rows join on transaction_id; order cube and order freight are aggregated
per order (map-side partial sums) and joined back, which AQE can split when
one order is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.functions.exprs import as_double, pct, period_key
from marginlens.operators.allocation import allocate_pool
from marginlens.operators.dedup import first_row_per_key, one_row_per_key

INVOICE_COLUMNS = [
    "transaction_id", "order_id", "invoice_id", "invoice_line_id", "transaction_date",
    "posting_date", "customer_id", "product_id", "sales_rep_id", "region_id", "business_unit",
    "quantity_sold", "gross_sales_amount", "discount_amount", "returns_amount", "net_sales_amount",
]

LINE_MARGIN_COLUMNS = [
    "transaction_id", "order_id", "transaction_date", "period", "customer_id", "product_id",
    "product_category", "plant_id", "customer_segment", "customer_type", "sales_region",
    "business_unit", "quantity_sold", "gross_sales_amount", "discount_amount", "returns_amount",
    "net_sales_amount", "material_cost", "labor_cost", "freight_cost", "rebate_amount",
    "gross_profit", "contribution_margin",
]


# Invoice columns the margin layer needs; the dedup packs its columns into one
# struct, so projecting first keeps the Parquet scan pruned.
MARGIN_INPUT_COLUMNS = [
    "transaction_id", "order_id", "invoice_line_id", "transaction_date", "customer_id", "product_id",
    "business_unit", "quantity_sold", "gross_sales_amount", "discount_amount", "returns_amount",
    "net_sales_amount",
]

# Lookups of up to so many rows are sent to every executor (some 100 bytes a row); larger ones are joined by a shuffle.
MOST_LOOKUP_ROWS = 2_000_000


# Raise this when the columns of the wide line margin or their meaning change, so that stored tables are built anew.
WIDE_LAYOUT = 1


def sales_clean(invoice_lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Positive-quantity lines, one per invoice_line_id (smallest transaction_id).

    ``columns`` limits the output (and the scan) to what a caller needs.
    """
    positive = invoice_lines.filter(F.col("quantity_sold") > 0).select(*(columns or INVOICE_COLUMNS))
    return first_row_per_key(positive, "invoice_line_id", "transaction_id")


def returns(invoice_lines: DataFrame) -> DataFrame:
    """Every negative-quantity line, as loaded (repeats kept)."""
    return invoice_lines.filter(F.col("quantity_sold") < 0).select(
        "transaction_id", "order_id", "invoice_line_id", "transaction_date", "customer_id",
        "product_id", "quantity_sold", "gross_sales_amount", "discount_amount", "returns_amount",
        "net_sales_amount", "invoice_id", "posting_date", "sales_rep_id", "region_id", "business_unit",
    )


def contract_rates(rebate_programs: DataFrame) -> DataFrame:
    """One contract per customer (customer_id, rebate_program_id, rebate_rate)."""
    contracts = rebate_programs.select("customer_id", "rebate_program_id", "rebate_rate")
    return one_row_per_key(contracts, "customer_id")


def order_freight(shipments: DataFrame) -> DataFrame:
    """Freight billed per order: sum over its shipment rows, and the row count."""
    return shipments.groupBy("order_id").agg(
        F.sum("freight_cost").alias("order_freight"),
        F.count(F.lit(1)).alias("shipment_rows"),
    )


def lookup(frame: DataFrame, source: DataFrame) -> DataFrame:
    """``frame`` as the small side of a join with the lines, if the table it comes from is small enough.

    Moving every line to its product or account costs far more than sending these to all executors.
    """
    return F.broadcast(frame) if source.count() <= MOST_LOOKUP_ROWS else frame


def line_margin_wide(
    invoice_lines: DataFrame,
    products: DataFrame,
    accounts: DataFrame,
    cost_lines: DataFrame,
    shipments: DataFrame,
    rebate_programs: DataFrame,
    clean: DataFrame | None = None,
) -> DataFrame:
    """Line margin plus the attributes downstream reports group by.

    ``clean`` may pass already-computed clean lines (any superset of the
    margin input columns) so a session dedups the invoice lines once.

    Extra columns beyond the published line margin: invoice_line_id,
    product_name, product_subcategory, unit_weight_g, cube_index,
    customer_name, machine_hours, rebate_rate and rebate_amount_exact (the
    rebate as an exact DECIMAL, for sums that are rounded to the cent).
    """
    if clean is None:
        clean = sales_clean(invoice_lines, MARGIN_INPUT_COLUMNS)
    clean = clean.select(*MARGIN_INPUT_COLUMNS)
    prod = products.select(
        "product_id", "product_name", "product_category", "product_subcategory", "plant_id",
        "unit_weight_g", "cube_index",
    )
    acct = accounts.select(
        "customer_id", "customer_name", "customer_segment", "customer_type", "sales_region"
    ).join(contract_rates(rebate_programs).drop("rebate_program_id"), "customer_id", "left")
    cost = cost_lines.select("transaction_id", "material_cost", "labor_cost", "machine_hours")

    cube = F.col("quantity_sold") * F.col("unit_weight_g") / 1000.0 * F.col("cube_index")
    # Order cube counts every clean line that has a product, before the
    # account and cost joins can drop lines.
    sizes = lookup(products.select("product_id", "unit_weight_g", "cube_index"), products)
    order_cube = clean.join(sizes, "product_id", "inner").groupBy("order_id").agg(F.sum(cube).alias("order_cube"))
    orders = order_cube.join(order_freight(shipments), "order_id", "left")

    # Large tables first, while the lines are narrow; names and other attributes
    # come last, so they are not moved again by each of these joins.
    lines = (
        clean.join(cost, "transaction_id", "inner")
        .join(orders, "order_id", "inner")
        .join(lookup(prod, products), "product_id", "inner")
        .join(lookup(acct, accounts), "customer_id", "inner")
        .withColumn("cube", cube)
    )

    net = F.col("net_sales_amount")
    freight = F.try_divide(
        as_double("order_freight") * F.col("cube"),
        F.when(F.col("order_cube") != 0, F.col("order_cube")),
    )
    rebate = (net * F.coalesce(F.col("rebate_rate"), F.lit(0))).cast("double")
    gross_profit = (net - F.col("material_cost") - F.col("labor_cost")).cast("double")
    return lines.select(
        "transaction_id", "order_id", "transaction_date",
        period_key("transaction_date").alias("period"),
        "customer_id", "product_id", "product_category", "plant_id", "customer_segment",
        "customer_type", "sales_region", "business_unit", "quantity_sold",
        as_double("gross_sales_amount").alias("gross_sales_amount"),
        as_double("discount_amount").alias("discount_amount"),
        as_double("returns_amount").alias("returns_amount"),
        as_double("net_sales_amount").alias("net_sales_amount"),
        as_double("material_cost").alias("material_cost"),
        as_double("labor_cost").alias("labor_cost"),
        freight.alias("freight_cost"),
        rebate.alias("rebate_amount"),
        gross_profit.alias("gross_profit"),
        (gross_profit - freight - rebate).alias("contribution_margin"),
        "invoice_line_id", "product_name", "product_subcategory", "unit_weight_g", "cube_index",
        "customer_name", "machine_hours",
        F.coalesce(as_double("rebate_rate"), F.lit(0.0)).alias("rebate_rate"),
        (net * F.coalesce(F.col("rebate_rate"), F.lit(0))).alias("rebate_amount_exact"),
    )


def line_margin(wide: DataFrame) -> DataFrame:
    """The published line-margin columns."""
    return wide.select(*LINE_MARGIN_COLUMNS)


def write_line_margin(frame: DataFrame, path: str) -> None:
    """Write line margin as Parquet partitioned by period, replacing any earlier table.

    Rows are rebalanced by period: small months are written by one task, and
    adaptive execution splits large ones into tasks of its advisory size.
    """
    frame.hint("rebalance", F.col("period")).write.mode("overwrite").partitionBy("period").parquet(path)


MONTHLY_KEYS = [
    "period", "customer_id", "customer_name", "customer_segment", "customer_type", "sales_region", "product_id", "business_unit",
]
MONTHLY_SUMS = [
    "quantity_sold", "gross_sales_amount", "discount_amount", "returns_amount", "net_sales_amount", "material_cost",
    "labor_cost", "freight_cost", "rebate_amount", "gross_profit", "contribution_margin",
]


def monthly_margin(wide: DataFrame) -> DataFrame:
    """The line margin summed per month, customer, product and business unit.

    The columns keep their names, so the views below take this frame in place of the
    lines and give the same figures.
    """
    return wide.groupBy(*MONTHLY_KEYS).agg(*[F.sum(c).alias(c) for c in MONTHLY_SUMS])


def customer_profitability(wide: DataFrame) -> DataFrame:
    """Per customer: net revenue, gross profit, rebates, freight, contribution and margins."""
    out = wide.groupBy(
        "customer_id", "customer_name", "customer_segment", "customer_type", "sales_region"
    ).agg(
        F.sum("net_sales_amount").alias("net_revenue"),
        F.sum("gross_profit").alias("gross_profit"),
        F.sum("rebate_amount").alias("rebates"),
        F.sum("freight_cost").alias("freight"),
        F.sum("contribution_margin").alias("contribution"),
    )
    return out.select(
        "customer_id", "customer_name", "customer_segment", "customer_type", "sales_region",
        "net_revenue", "gross_profit", pct("gross_profit", "net_revenue").alias("gross_margin_pct"),
        "rebates", "freight", "contribution",
        pct("contribution", "net_revenue").alias("contribution_margin_pct"),
    )


def sku_profitability(wide: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: units, net revenue, gross profit, contribution (before overhead)."""
    sums = wide.groupBy("product_id").agg(
        F.sum("quantity_sold").alias("units"),
        F.sum("net_sales_amount").alias("net_revenue"),
        F.sum("gross_profit").alias("gross_profit"),
        F.sum("contribution_margin").alias("contribution"),
    )
    attrs = products.select(
        "product_id", "product_name", "product_category", "product_subcategory", "plant_id"
    )
    return sums.join(attrs, "product_id", "inner").select(
        "product_id", "product_name", "product_category", "product_subcategory", "plant_id",
        "units", "net_revenue", "gross_profit", "contribution",
        pct("contribution", "net_revenue").alias("contribution_margin_pct"),
    )


def overhead_allocated(cost_lines: DataFrame, overhead_pools: DataFrame) -> DataFrame:
    """Each plant-month pool spread over products by units produced and by machine hours."""
    base = cost_lines.groupBy(
        "product_id", "plant_id", period_key("production_date").alias("period")
    ).agg(
        F.sum("units_produced").alias("units"),
        F.sum("machine_hours").alias("hours"),
    )
    pools = overhead_pools.groupBy("plant_id", period_key("month").alias("period")).agg(
        F.sum("overhead_pool_usd").alias("pool")
    )
    joined = base.join(pools, ["plant_id", "period"], "inner")
    joined = allocate_pool(joined, ["plant_id", "period"], "units", "pool", "overhead_by_units")
    joined = allocate_pool(joined, ["plant_id", "period"], "hours", "pool", "overhead_by_machine_hours")
    return joined.select(
        "product_id", "plant_id", "period", "overhead_by_units", "overhead_by_machine_hours"
    )


def sku_net_margin_by_basis(sku_prof: DataFrame, allocated: DataFrame) -> DataFrame:
    """Contribution less allocated overhead, as a share of net revenue, under both bases."""
    overhead = allocated.groupBy("product_id").agg(
        F.sum("overhead_by_units").alias("oh_units"),
        F.sum("overhead_by_machine_hours").alias("oh_hours"),
    )
    joined = sku_prof.join(overhead, "product_id", "inner")
    return joined.select(
        "product_id", "product_name", "product_category", "net_revenue", "contribution",
        "oh_units", "oh_hours",
        pct(F.col("contribution") - F.col("oh_units"), "net_revenue").alias("net_margin_pct_units_basis"),
        pct(F.col("contribution") - F.col("oh_hours"), "net_revenue").alias("net_margin_pct_hours_basis"),
    )


def budget_vs_actual(wide: DataFrame, profit_centers: DataFrame, budgets: DataFrame) -> DataFrame:
    """Actual revenue and gross profit against budget per profit centre and month."""
    centres = profit_centers.select("business_unit", F.col("profit_center_id").alias("profit_center"))
    actual = (
        wide.join(centres, "business_unit", "inner")
        .groupBy("profit_center", "period")
        .agg(
            F.sum("net_sales_amount").alias("actual_revenue"),
            F.sum("gross_profit").alias("actual_gross_profit"),
        )
    )
    plan_period = F.format_string("%04d-%02d", F.col("fiscal_year"), F.col("fiscal_period"))
    plan = budgets.groupBy("profit_center", plan_period.alias("period")).agg(
        F.sum("budget_revenue").cast("double").alias("budget_revenue"),
        F.sum("forecast_revenue").cast("double").alias("forecast_revenue"),
        F.sum("budget_profit").cast("double").alias("budget_profit"),
    )
    both = plan.join(actual, ["profit_center", "period"], "full_outer")
    # NULL when a side is missing (NULL operand) or there is no budget to compare with
    variance = F.when(F.col("budget_revenue") != 0, F.col("actual_revenue") - F.col("budget_revenue"))
    return both.select(
        "profit_center", "period", "budget_revenue", "forecast_revenue", "actual_revenue",
        variance.alias("revenue_variance"),
        pct(variance, "budget_revenue").alias("revenue_variance_pct"),
        "budget_profit", "actual_gross_profit",
    )


def margin_waterfall(wide: DataFrame) -> DataFrame:
    """Per period: the ten sums from gross sales down to contribution."""
    return wide.groupBy("period").agg(
        F.sum("gross_sales_amount").alias("gross_sales"),
        F.sum("discount_amount").alias("discounts"),
        F.sum("returns_amount").alias("returns"),
        F.sum("net_sales_amount").alias("net_sales"),
        F.sum("material_cost").alias("material_cost"),
        F.sum("labor_cost").alias("labor_cost"),
        F.sum("gross_profit").alias("gross_profit"),
        F.sum("freight_cost").alias("freight_cost"),
        F.sum("rebate_amount").alias("rebates"),
        F.sum("contribution_margin").alias("contribution_margin"),
    )


__all__ = [
    "INVOICE_COLUMNS", "LINE_MARGIN_COLUMNS", "budget_vs_actual", "contract_rates",
    "customer_profitability", "line_margin", "line_margin_wide", "margin_waterfall", "monthly_margin",
    "order_freight", "overhead_allocated", "returns", "sales_clean", "sku_net_margin_by_basis",
    "sku_profitability", "write_line_margin",
]
