"""Column types of the twelve raw tables.

Tables are always read with these declared types, never inferred, so a file
with a drifted type fails at read time instead of silently changing a report.
Money is DECIMAL(18,2), rates DECIMAL(9,4), quantities and physical drivers
DOUBLE, dates DATE.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    "invoice_lines": (
        "transaction_id STRING, order_id STRING, invoice_id STRING, invoice_line_id STRING, "
        "transaction_date DATE, posting_date DATE, customer_id STRING, product_id STRING, "
        "sales_rep_id STRING, region_id STRING, business_unit STRING, quantity_sold DOUBLE, "
        "gross_sales_amount DECIMAL(18,2), discount_amount DECIMAL(18,2), "
        "returns_amount DECIMAL(18,2), net_sales_amount DECIMAL(18,2)"
    ),
    "cost_lines": (
        "transaction_id STRING, product_id STRING, plant_id STRING, material_id STRING, "
        "production_date DATE, units_produced BIGINT, material_kg DOUBLE, machine_hours DOUBLE, "
        "material_cost DECIMAL(18,2), labor_cost DECIMAL(18,2), scrap_rate DECIMAL(9,4)"
    ),
    "shipments": "order_id STRING, customer_id STRING, ship_date DATE, freight_cost DECIMAL(18,2)",
    "products": (
        "product_id STRING, product_code STRING, product_name STRING, product_category STRING, "
        "product_subcategory STRING, brand STRING, sku STRING, product_line STRING, material STRING, "
        "unit_weight_g DOUBLE, cube_index DOUBLE, list_price_usd DECIMAL(18,4), plant_id STRING, "
        "launch_date DATE, discontinued_flag STRING"
    ),
    "accounts": (
        "customer_id STRING, customer_name STRING, customer_type STRING, customer_segment STRING, "
        "industry STRING, sales_region STRING, country STRING, state STRING, city STRING, "
        "parent_customer STRING, sales_rep_id STRING, payment_terms_days INT, "
        "base_discount_pct DECIMAL(9,4)"
    ),
    "sales_reps": (
        "sales_rep_id STRING, sales_rep_name STRING, sales_region STRING, sales_org STRING, "
        "hire_date DATE, commission_rate DECIMAL(9,4)"
    ),
    "rebate_programs": (
        "rebate_program_id STRING, customer_id STRING, rebate_type STRING, "
        "rebate_rate DECIMAL(9,4), status STRING"
    ),
    "material_prices": "month DATE, material STRING, cost_per_kg DECIMAL(18,4)",
    "overhead_pools": "month DATE, plant_id STRING, overhead_pool_usd DECIMAL(18,2)",
    "opex_entries": (
        "expense_id STRING, gl_account BIGINT, cost_center STRING, expense_function STRING, "
        "expense_date DATE, expense_amount DECIMAL(18,2)"
    ),
    "budgets": (
        "fiscal_year INT, fiscal_period INT, profit_center STRING, business_unit STRING, "
        "cost_center STRING, budget_revenue DECIMAL(18,2), budget_cost DECIMAL(18,2), "
        "budget_profit DECIMAL(18,2), forecast_revenue DECIMAL(18,2), forecast_cost DECIMAL(18,2)"
    ),
    "profit_centers": (
        "profit_center_id STRING, profit_center_name STRING, business_unit STRING, "
        "division STRING, manager STRING"
    ),
}

# Written reports and the findings they are scored against; not part of the star schema.
REPORT_SCHEMAS = {
    "findings": "finding_id BIGINT, finding_name STRING, must_mention ARRAY<STRING>, weight BIGINT",
    "analyst_reports": "report_id BIGINT, written_on DATE, report_text STRING",
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def schema_of(name: str) -> StructType:
    """The declared StructType of raw table ``name``."""
    return StructType.fromDDL(RAW_SCHEMAS[name])
