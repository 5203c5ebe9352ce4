"""Reference SQL (DuckDB dialect) for the legacy views, used by the tests."""

FULL_TRANSACTIONS_CTE = """
WITH ft AS (
  SELECT i.transaction_id, i.order_id, i.transaction_date,
         CAST(year(i.transaction_date) AS INTEGER) AS year, CAST(quarter(i.transaction_date) AS INTEGER) AS quarter,
         CAST(month(i.transaction_date) AS INTEGER) AS month,
         i.customer_id, a.customer_name, a.customer_segment, a.sales_region,
         i.product_id, p.product_name, p.product_category, p.product_subcategory, i.quantity_sold,
         CAST(i.gross_sales_amount AS DOUBLE) AS gross_sales_amount,
         CAST(i.discount_amount AS DOUBLE) AS discount_amount,
         CAST(i.returns_amount AS DOUBLE) AS returns_amount,
         CAST(i.net_sales_amount AS DOUBLE) AS net_sales_amount,
         CAST(k.material_cost AS DOUBLE) AS material_cost, CAST(k.labor_cost AS DOUBLE) AS labor_cost,
         CAST(k.material_cost + k.labor_cost AS DOUBLE) AS actual_cogs,
         CAST(i.net_sales_amount * s.commission_rate AS DOUBLE) AS commission_amount,
         CAST(i.net_sales_amount * r.rebate_rate AS DOUBLE) AS rebate_amount,
         CAST(i.net_sales_amount - (k.material_cost + k.labor_cost) AS DOUBLE) AS gross_profit,
         i.gross_sales_amount AS g_dec, i.discount_amount AS d_dec, i.net_sales_amount AS n_dec
  FROM invoice_lines i
  LEFT JOIN cost_lines k ON k.transaction_id = i.transaction_id
  LEFT JOIN accounts a ON a.customer_id = i.customer_id
  LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN sales_reps s ON s.sales_rep_id = i.sales_rep_id
  LEFT JOIN rebate_programs r ON r.customer_id = i.customer_id
),
ftx AS (
  SELECT ft.* EXCLUDE (g_dec, d_dec, n_dec),
         100.0 * gross_profit / NULLIF(net_sales_amount, 0) AS gross_margin_pct,
         gross_profit - rebate_amount - commission_amount AS contribution_margin,
         100.0 * (gross_profit - rebate_amount - commission_amount) / NULLIF(net_sales_amount, 0) AS contribution_margin_pct,
         gross_sales_amount / NULLIF(quantity_sold, 0) AS realized_unit_price,
         100.0 * discount_amount / NULLIF(gross_sales_amount, 0) AS discount_pct
  FROM ft
)
"""

LEGACY_FULL_TRANSACTIONS_SQL = FULL_TRANSACTIONS_CTE + "SELECT * FROM ftx"

LEGACY_MONTHLY_DEMAND_SQL = FULL_TRANSACTIONS_CTE + """
SELECT year, month, CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS year_month,
       product_category, product_subcategory, customer_segment, sales_region,
       sum(quantity_sold) AS total_quantity, sum(gross_sales_amount) AS total_gross_sales,
       sum(discount_amount) AS total_discount, sum(net_sales_amount) AS total_net_sales,
       sum(gross_profit) AS total_gross_profit, sum(contribution_margin) AS total_contribution_margin,
       avg(realized_unit_price) AS avg_unit_price, avg(discount_pct) AS avg_discount_pct
FROM ftx GROUP BY year, month, product_category, product_subcategory, customer_segment, sales_region
"""

LEGACY_PROFIT_WATERFALL_SQL = FULL_TRANSACTIONS_CTE + """
SELECT year, quarter, sum(gross_sales_amount) AS gross_sales, sum(discount_amount) AS discounts,
       sum(returns_amount) AS returns, sum(net_sales_amount) AS net_sales, sum(material_cost) AS material_cost,
       sum(labor_cost) AS labor_cost, sum(actual_cogs) AS total_cogs, sum(gross_profit) AS gross_profit,
       sum(rebate_amount) AS total_rebates, sum(commission_amount) AS total_commissions,
       sum(contribution_margin) AS contribution_margin
FROM ftx GROUP BY year, quarter
"""

LEGACY_CUSTOMER_MARGINS_SQL = FULL_TRANSACTIONS_CTE + """
SELECT customer_id, customer_name, customer_segment, sales_region, count(DISTINCT order_id) AS total_orders,
       sum(quantity_sold) AS total_units, sum(gross_sales_amount) AS total_gross_sales,
       sum(net_sales_amount) AS total_net_sales, sum(actual_cogs) AS total_cogs,
       sum(gross_profit) AS total_gross_profit, sum(contribution_margin) AS total_contribution_margin,
       100.0 * sum(contribution_margin) / NULLIF(sum(net_sales_amount), 0) AS pocket_margin_pct
FROM ftx GROUP BY customer_id, customer_name, customer_segment, sales_region
"""

LEGACY_PRODUCT_MARGINS_SQL = FULL_TRANSACTIONS_CTE + """
SELECT product_id, product_name, product_category, sum(quantity_sold) AS total_units,
       sum(gross_sales_amount) AS total_gross_sales, sum(net_sales_amount) AS total_net_sales,
       sum(actual_cogs) AS total_cogs, sum(gross_profit) AS total_gross_profit,
       sum(contribution_margin) AS total_contribution_margin,
       100.0 * sum(gross_profit) / NULLIF(sum(net_sales_amount), 0) AS gross_margin_pct,
       avg(actual_cogs / NULLIF(quantity_sold, 0)) AS avg_cost_per_unit,
       avg(realized_unit_price) AS avg_selling_price
FROM ftx GROUP BY product_id, product_name, product_category
"""
