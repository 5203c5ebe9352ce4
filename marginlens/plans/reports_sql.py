"""Reference SQL (DuckDB dialect) for the unfiltered reports, used by the tests."""

from marginlens.plans.semantic_sql import LINE_MARGIN_CTE, CUSTOMER_PROFITABILITY_SQL

OVERVIEW_KPIS_SQL = LINE_MARGIN_CTE + """
SELECT COALESCE(sum(gross_sales_amount), 0) AS total_gross_sales,
       COALESCE(sum(net_sales_amount), 0) AS total_net_sales,
       COALESCE(sum(quantity_sold), 0) AS total_units,
       COALESCE(sum(gross_profit), 0) AS total_gross_profit,
       COALESCE(sum(contribution_margin), 0) AS total_contribution_margin,
       COALESCE(100.0 * sum(gross_profit) / NULLIF(sum(net_sales_amount), 0), 0) AS gross_margin_pct,
       COALESCE(100.0 * sum(contribution_margin) / NULLIF(sum(net_sales_amount), 0), 0) AS pocket_margin_pct,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS active_customers
FROM lm
"""

TRAILING_KPIS_SQL = LINE_MARGIN_CTE + """
SELECT m.period, COALESCE(sum(gross_sales_amount), 0) AS total_gross_sales,
       COALESCE(sum(net_sales_amount), 0) AS total_net_sales,
       COALESCE(sum(quantity_sold), 0) AS total_units,
       COALESCE(sum(gross_profit), 0) AS total_gross_profit,
       COALESCE(sum(contribution_margin), 0) AS total_contribution_margin,
       COALESCE(100.0 * sum(gross_profit) / NULLIF(sum(net_sales_amount), 0), 0) AS gross_margin_pct,
       COALESCE(100.0 * sum(contribution_margin) / NULLIF(sum(net_sales_amount), 0), 0) AS pocket_margin_pct,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS active_customers
FROM (SELECT DISTINCT period FROM lm) m
JOIN lm ON lm.period <= m.period
       AND lm.period > strftime(CAST(m.period || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m')
GROUP BY m.period
"""

MONTHLY_TREND_SQL = LINE_MARGIN_CTE + """
SELECT period AS year_month, COALESCE(sum(net_sales_amount), 0) AS net_sales,
       COALESCE(sum(gross_profit), 0) AS gross_profit,
       COALESCE(sum(contribution_margin), 0) AS contribution_margin,
       COALESCE(sum(quantity_sold), 0) AS quantity_sold
FROM lm GROUP BY period
"""

REGIONAL_SHARE_SQL = LINE_MARGIN_CTE + """
SELECT sales_region, sum(net_sales_amount) AS net_sales, sum(quantity_sold) AS quantity_sold,
       100.0 * sum(net_sales_amount) / NULLIF((SELECT sum(net_sales_amount) FROM lm), 0) AS share_pct
FROM lm GROUP BY sales_region
"""

TOP_PRODUCTS_SQL = LINE_MARGIN_CTE + """
SELECT CAST(row_number() OVER (ORDER BY net_sales DESC, product_name, product_category) AS INTEGER) AS rank, *
FROM (
  SELECT product_name, product_category, sum(quantity_sold) AS units_sold,
         COALESCE(sum(net_sales_amount), 0) AS net_sales, COALESCE(sum(gross_profit), 0) AS gross_profit,
         COALESCE(100.0 * sum(gross_profit) / NULLIF(sum(net_sales_amount), 0), 0) AS gross_margin_pct
  FROM lm GROUP BY product_name, product_category
)
ORDER BY rank LIMIT 5
"""

TOP_CUSTOMERS_SQL = LINE_MARGIN_CTE + """
SELECT CAST(row_number() OVER (ORDER BY net_sales DESC, customer_name, customer_segment) AS INTEGER) AS rank, *
FROM (
  SELECT customer_name, customer_segment, COALESCE(sum(net_sales_amount), 0) AS net_sales,
         COALESCE(sum(contribution_margin), 0) AS contribution_margin,
         COALESCE(100.0 * sum(contribution_margin) / NULLIF(sum(net_sales_amount), 0), 0) AS pocket_margin_pct
  FROM lm GROUP BY customer_name, customer_segment
)
ORDER BY rank LIMIT 5
"""

_DEMAND_TREND = LINE_MARGIN_CTE + """
SELECT {period} AS time_period, product_category, sum(quantity_sold) AS total_units,
       COALESCE(sum(net_sales_amount) / NULLIF(sum(quantity_sold), 0), 0) AS avg_unit_price,
       sum(net_sales_amount) AS net_sales
FROM lm GROUP BY ALL
"""
DEMAND_TREND_MONTHLY_SQL = _DEMAND_TREND.format(period="period")
DEMAND_TREND_WEEKLY_SQL = _DEMAND_TREND.format(period="strftime(transaction_date, '%Y-W%W')")
DEMAND_TREND_DAILY_SQL = _DEMAND_TREND.format(period="strftime(transaction_date, '%Y-%m-%d')")

SEASONALITY_SQL = LINE_MARGIN_CTE + """
SELECT CAST(month(transaction_date) AS INTEGER) AS month_num, strftime(transaction_date, '%B') AS month_name,
       sum(quantity_sold) AS total_units, sum(net_sales_amount) AS net_sales
FROM lm GROUP BY ALL
"""

SEGMENT_SHARE_SQL = LINE_MARGIN_CTE + """
SELECT customer_segment, customer_type, sum(quantity_sold) AS total_units, sum(net_sales_amount) AS net_sales
FROM lm GROUP BY ALL
"""

_ELASTICITY_POINTS = LINE_MARGIN_CTE + """,
pts AS (
  SELECT product_category, ln(greatest(net_sales_amount / quantity_sold, 0.01)) AS x,
         ln(greatest(quantity_sold, 1)) AS y
  FROM lm WHERE quantity_sold > 0 AND net_sales_amount > 0
)
"""

PRICE_ELASTICITY_SQL = _ELASTICITY_POINTS + """,
fit AS (SELECT count(*) AS n, regr_slope(y, x) AS s, regr_r2(y, x) AS r2 FROM pts)
SELECT n AS n_points,
       CASE WHEN n > 10 AND s IS NOT NULL THEN s ELSE -1.24 END AS elasticity,
       CASE WHEN n > 10 AND s IS NOT NULL THEN r2 END AS r_squared,
       (CASE WHEN n > 10 AND s IS NOT NULL THEN s ELSE -1.24 END) < -1 AS is_elastic
FROM fit
"""

ELASTICITY_BY_CATEGORY_SQL = _ELASTICITY_POINTS + """,
cats AS (SELECT DISTINCT product_category FROM lm),
fit AS (
  SELECT c.product_category, count(p.x) AS n, regr_slope(p.y, p.x) AS s, regr_r2(p.y, p.x) AS r2
  FROM cats c LEFT JOIN pts p ON p.product_category = c.product_category GROUP BY c.product_category
)
SELECT product_category, n AS n_points,
       CASE WHEN n > 10 AND s IS NOT NULL THEN s ELSE -1.24 END AS elasticity,
       CASE WHEN n > 10 AND s IS NOT NULL THEN r2 END AS r_squared,
       (CASE WHEN n > 10 AND s IS NOT NULL THEN s ELSE -1.24 END) < -1 AS is_elastic
FROM fit
"""

ELASTICITY_POINTS_SQL = LINE_MARGIN_CTE + """
SELECT transaction_id, product_category, net_sales_amount / quantity_sold AS realized_unit_price,
       quantity_sold, discount_amount / NULLIF(gross_sales_amount, 0) AS discount_rate
FROM lm WHERE quantity_sold > 0 AND net_sales_amount > 0
ORDER BY transaction_id LIMIT 500
"""

WATERFALL_ITEMS_SQL = LINE_MARGIN_CTE + """,
t AS (
  SELECT COALESCE(sum(gross_sales_amount), 0) g, COALESCE(sum(discount_amount), 0) d,
         COALESCE(sum(returns_amount), 0) r, COALESCE(sum(net_sales_amount), 0) n,
         COALESCE(sum(material_cost), 0) m, COALESCE(sum(labor_cost), 0) l,
         COALESCE(sum(gross_profit), 0) gp, COALESCE(sum(freight_cost), 0) f,
         COALESCE(sum(rebate_amount), 0) rb, COALESCE(sum(contribution_margin), 0) cm
  FROM lm
)
SELECT 1 AS step, 'Gross Sales' AS name, g AS amount, 'relative' AS kind FROM t
UNION ALL SELECT 2, 'Discounts', -d, 'relative' FROM t
UNION ALL SELECT 3, 'Returns', -r, 'relative' FROM t
UNION ALL SELECT 4, 'Net Sales', n, 'total' FROM t
UNION ALL SELECT 5, 'Material Cost', -m, 'relative' FROM t
UNION ALL SELECT 6, 'Labor Cost', -l, 'relative' FROM t
UNION ALL SELECT 7, 'Gross Profit', gp, 'total' FROM t
UNION ALL SELECT 8, 'Freight (Cube)', -f, 'relative' FROM t
UNION ALL SELECT 9, 'Rebates', -rb, 'relative' FROM t
UNION ALL SELECT 10, 'Contribution Margin', cm, 'total' FROM t
"""

COST_SHARES_SQL = LINE_MARGIN_CTE + """,
t AS (SELECT COALESCE(sum(material_cost), 0) m, COALESCE(sum(labor_cost), 0) l,
             COALESCE(sum(freight_cost), 0) f FROM lm)
SELECT 'Direct Material Cost' AS name, m AS value, 100.0 * m / NULLIF(m + l + f, 0) AS share_pct FROM t
UNION ALL SELECT 'Direct Labor Cost', l, 100.0 * l / NULLIF(m + l + f, 0) FROM t
UNION ALL SELECT 'Freight Cost (Outbound)', f, 100.0 * f / NULLIF(m + l + f, 0) FROM t
"""

CUSTOMER_MATRIX_SQL = LINE_MARGIN_CTE + """
SELECT customer_name, customer_segment, sum(quantity_sold) AS total_units,
       COALESCE(sum(net_sales_amount), 0) AS net_sales,
       COALESCE(100.0 * COALESCE(sum(gross_profit), 0) / NULLIF(sum(net_sales_amount), 0), 0) AS gross_margin_pct,
       COALESCE(100.0 * COALESCE(sum(contribution_margin), 0) / NULLIF(sum(net_sales_amount), 0), 0) AS pocket_margin_pct
FROM lm GROUP BY customer_name, customer_segment HAVING sum(quantity_sold) > 0
"""

SKU_MARGINS_SQL = LINE_MARGIN_CTE + """
SELECT product_name, product_category, product_subcategory, sum(quantity_sold) AS units_sold,
       COALESCE(sum(net_sales_amount), 0) AS net_revenue,
       COALESCE(sum(material_cost), 0) + COALESCE(sum(labor_cost), 0) AS direct_cogs,
       COALESCE(sum(gross_profit), 0) AS gross_profit,
       COALESCE(100.0 * COALESCE(sum(gross_profit), 0) / NULLIF(sum(net_sales_amount), 0), 0) AS gross_margin_pct,
       COALESCE(sum(contribution_margin), 0) AS contribution_margin,
       COALESCE(100.0 * COALESCE(sum(contribution_margin), 0) / NULLIF(sum(net_sales_amount), 0), 0) AS pocket_margin_pct
FROM lm GROUP BY product_name, product_category, product_subcategory
"""

_OPEX_RANGE = LINE_MARGIN_CTE + """,
rng AS (SELECT min(transaction_date) lo, max(transaction_date) hi FROM lm),
ox AS (SELECT o.* FROM opex_entries o, rng WHERE o.expense_date BETWEEN rng.lo AND rng.hi)
"""

OPEX_DETAIL_SQL = _OPEX_RANGE + """
SELECT expense_function, cost_center, gl_account, CAST(sum(expense_amount) AS DOUBLE) AS total_expense
FROM ox GROUP BY ALL
"""

OPEX_BY_FUNCTION_SQL = _OPEX_RANGE + """
SELECT expense_function, CAST(sum(expense_amount) AS DOUBLE) AS total_expense FROM ox GROUP BY ALL
"""

BUDGET_BY_PROFIT_CENTER_SQL = """
SELECT b.profit_center, COALESCE(any_value(pc.profit_center_name), b.profit_center) AS profit_center_name,
       COALESCE(any_value(pc.business_unit), 'Corporate') AS business_unit,
       CAST(sum(b.budget_revenue) AS DOUBLE) AS total_budget_revenue,
       CAST(sum(b.budget_cost) AS DOUBLE) AS total_budget_cost,
       CAST(sum(b.budget_profit) AS DOUBLE) AS total_budget_profit,
       CAST(sum(b.forecast_revenue) AS DOUBLE) AS total_forecast_revenue
FROM budgets b LEFT JOIN profit_centers pc ON pc.profit_center_id = b.profit_center
GROUP BY b.profit_center
"""

COST_TO_SERVE_SQL = LINE_MARGIN_CTE + """
SELECT product_category, sum(net_sales_amount) AS net_revenue, sum(freight_cost) AS freight,
       sum(rebate_amount) AS rebates,
       sum(freight_cost) / NULLIF(sum(net_sales_amount), 0) AS freight_per_revenue_dollar,
       sum(rebate_amount) / NULLIF(sum(net_sales_amount), 0) AS rebate_per_revenue_dollar
FROM lm GROUP BY product_category
"""

CUSTOMER_COST_TO_SERVE_SQL = LINE_MARGIN_CTE + """
SELECT customer_id, any_value(customer_name) AS customer_name, any_value(customer_segment) AS customer_segment,
       any_value(sales_region) AS sales_region, sum(net_sales_amount) AS net_revenue,
       sum(freight_cost) AS freight, sum(rebate_amount) AS rebates, count(DISTINCT order_id) AS orders,
       sum(freight_cost) / NULLIF(sum(net_sales_amount), 0) AS freight_per_revenue_dollar,
       sum(rebate_amount) / NULLIF(sum(net_sales_amount), 0) AS rebate_per_revenue_dollar,
       (COALESCE(sum(freight_cost), 0) + sum(rebate_amount)) / NULLIF(sum(net_sales_amount), 0) AS cost_to_serve_per_revenue_dollar
FROM lm GROUP BY customer_id
"""

REBATE_TRAP_SQL = """
WITH c AS (
  SELECT * FROM ({base}) WHERE gross_margin_pct IS NOT NULL AND contribution_margin_pct IS NOT NULL
),
r AS (
  SELECT c.*, CAST(rank() OVER (ORDER BY gross_margin_pct DESC) AS INTEGER) AS gross_rank,
         CAST(rank() OVER (ORDER BY contribution_margin_pct DESC) AS INTEGER) AS net_rank
  FROM c
)
SELECT r.customer_id, r.customer_name, r.gross_margin_pct, r.contribution_margin_pct,
       CAST(COALESCE(rp.rebate_rate, 0) AS DOUBLE) AS rebate_rate, gross_rank, net_rank,
       net_rank - gross_rank AS rank_gap, contribution_margin_pct < 0 AS negative_pocket
FROM r LEFT JOIN rebate_programs rp ON rp.customer_id = r.customer_id
""".format(base=CUSTOMER_PROFITABILITY_SQL)

FILTER_DATE_BOUNDS_SQL = LINE_MARGIN_CTE + """
SELECT min(transaction_date) AS min_date, max(transaction_date) AS max_date FROM lm
"""

FILTER_OPTIONS_SQL = LINE_MARGIN_CTE + """,
v AS (
  SELECT DISTINCT 'category' AS dimension, product_category AS value FROM lm WHERE product_category IS NOT NULL
  UNION SELECT DISTINCT 'segment', customer_segment FROM lm WHERE customer_segment IS NOT NULL
  UNION SELECT DISTINCT 'region', sales_region FROM lm WHERE sales_region IS NOT NULL
)
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE "binary") AS INTEGER) AS position
FROM v
"""

CALENDAR_DIMENSION_SQL = """
WITH b AS (SELECT date_trunc('month', min(transaction_date)) lo, max(transaction_date) hi FROM invoice_lines),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST(day(date) AS INTEGER) AS day, CAST(weekofyear(date) AS INTEGER) AS week,
       CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS fiscal_period,
       CAST(quarter(date) AS INTEGER) AS fiscal_quarter, CAST(year(date) AS INTEGER) AS fiscal_year
FROM d
"""

DATASET_SUMMARY_SQL = """
SELECT count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT product_id) AS product_count,
       (SELECT count(DISTINCT i.customer_id) FROM invoice_lines i
          WHERE i.customer_id IN (SELECT customer_id FROM accounts)) AS known_customer_count,
       (SELECT count(DISTINCT i.product_id) FROM invoice_lines i
          WHERE i.product_id IN (SELECT product_id FROM products)) AS known_product_count,
       CAST(sum(quantity_sold) AS DOUBLE) AS total_quantity,
       CAST(sum(gross_sales_amount) AS DOUBLE) AS total_gross_sales,
       CAST(sum(net_sales_amount) AS DOUBLE) AS total_net_sales,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM invoice_lines
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in (
        "accounts", "budgets", "cost_lines", "invoice_lines", "material_prices", "opex_entries",
        "overhead_pools", "products", "profit_centers", "rebate_programs", "sales_reps", "shipments",
    )
)
