"""Reference SQL (DuckDB dialect) for the data-quality checks, used by the tests."""

from marginlens.plans.semantic_sql import LINE_MARGIN_CTE

DQ_ASSERTIONS_SQL = """
WITH tot AS (SELECT sum(net_sales_amount) AS net FROM invoice_lines),
c AS (
  SELECT 'net_ties' AS "check", (SELECT count(*) FROM invoice_lines WHERE quantity_sold > 0
      AND abs(gross_sales_amount - discount_amount - returns_amount - net_sales_amount) > 0.05) AS violations
  UNION ALL SELECT 'no_future_sales', (SELECT count(*) FROM invoice_lines WHERE transaction_date > DATE '2025-12-31')
  UNION ALL SELECT 'no_future_production', (SELECT count(*) FROM cost_lines WHERE production_date > DATE '2025-12-31')
  UNION ALL SELECT 'one_customer_per_order', (SELECT count(*) FROM (SELECT order_id FROM invoice_lines
      GROUP BY order_id HAVING count(DISTINCT customer_id) > 1))
  UNION ALL SELECT 'line_has_product', (SELECT count(*) FROM invoice_lines i
      WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
  UNION ALL SELECT 'line_has_customer', (SELECT count(*) FROM invoice_lines i
      WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_id = i.customer_id))
  UNION ALL SELECT 'positive_line_has_cost', (SELECT count(*) FROM invoice_lines i WHERE quantity_sold > 0
      AND NOT EXISTS (SELECT 1 FROM cost_lines k WHERE k.transaction_id = i.transaction_id))
  UNION ALL SELECT 'overhead_is_pooled', CASE WHEN (SELECT count(*) FROM overhead_pools) > 0 THEN 0 ELSE 1 END
  UNION ALL SELECT 'opex_plausible', CASE WHEN (SELECT sum(expense_amount) FROM opex_entries) > 0.40 * (SELECT net FROM tot) THEN 1 ELSE 0 END
  UNION ALL SELECT 'budget_plausible', CASE WHEN (SELECT sum(budget_revenue) FROM budgets) > 2 * (SELECT net FROM tot) THEN 1 ELSE 0 END
)
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS ok FROM c
"""

DQ_WARNINGS_SQL = """
SELECT 'duplicate_invoice_lines' AS warning,
       (SELECT count(*) FROM (SELECT invoice_line_id FROM invoice_lines GROUP BY 1 HAVING count(*) > 1)) AS count
UNION ALL SELECT 'negative_quantity_lines', (SELECT count(*) FROM invoice_lines WHERE quantity_sold < 0)
"""

DQ_DUPLICATES_SQL = """
SELECT invoice_line_id, order_id, product_id, customer_id, count(*) AS occurrence_count,
       CAST(sum(net_sales_amount) AS DOUBLE) AS duplicate_revenue,
       CAST(round(sum(net_sales_amount) * 0.5, 2) AS DOUBLE) AS impact_usd,
       CAST(sum(net_sales_amount) AS DOUBLE) * (count(*) - 1) / count(*) AS excess_revenue
FROM invoice_lines GROUP BY ALL HAVING count(*) > 1
"""

DQ_RETURNS_SQL = """
SELECT transaction_id, order_id, invoice_line_id, customer_id, product_id, quantity_sold,
       CAST(net_sales_amount AS DOUBLE) AS net_sales_amount, transaction_date,
       CAST(abs(net_sales_amount) AS DOUBLE) AS impact_usd
FROM invoice_lines WHERE quantity_sold < 0
"""

DQ_PRICE_COST_DIVERGENCE_SQL = LINE_MARGIN_CTE + """
SELECT * FROM (
  SELECT product_id, product_name, product_category,
         avg(net_sales_amount / NULLIF(quantity_sold, 0)) AS avg_price,
         avg((material_cost + labor_cost) / NULLIF(quantity_sold, 0)) AS avg_unit_cogs,
         sum(gross_profit) AS total_gross_profit, sum(net_sales_amount) AS total_revenue,
         round(abs(sum(gross_profit)), 2) AS impact_usd
  FROM lm GROUP BY product_id, product_name, product_category
) WHERE avg_price < avg_unit_cogs OR total_gross_profit < 0
"""

DQ_REBATE_OUTLIERS_SQL = LINE_MARGIN_CTE + """
SELECT customer_id, customer_name, customer_segment, rebate_rate, net_revenue, total_rebates, contribution,
       impact_usd
FROM (
  SELECT customer_id, any_value(customer_name) AS customer_name, any_value(customer_segment) AS customer_segment,
         max(rebate_rate) AS rebate_rate, sum(net_sales_amount) AS net_revenue,
         sum(rebate_amount) AS total_rebates, sum(contribution_margin) AS contribution,
         CAST(round(sum(rebate_exact), 2) AS DOUBLE) AS impact_usd
  FROM lm GROUP BY customer_id
) WHERE rebate_rate > 0.08 OR total_rebates / NULLIF(net_revenue, 0) > 0.08
"""

DQ_SUMMARY_SQL = """
WITH d AS ({dup}), r AS ({ret}), v AS ({div}), o AS ({reb}),
s AS (
  SELECT (SELECT count(*) FROM invoice_lines) AS total_sales_rows,
         (SELECT COALESCE(sum(occurrence_count - 1), 0) FROM d) AS duplicate_lines_count,
         (SELECT COALESCE(sum(duplicate_revenue) / 2, 0) FROM d) AS duplicate_revenue_impact_usd,
         (SELECT count(*) FROM r) AS unflagged_returns_count,
         (SELECT abs(COALESCE(sum(net_sales_amount), 0)) FROM r) AS unflagged_returns_val_usd,
         (SELECT count(*) FROM v) AS price_cost_divergence_skus,
         (SELECT count(*) FROM o) AS rebate_outlier_customers,
         (SELECT count(*) FROM invoice_lines WHERE quantity_sold > 0
            AND abs(gross_sales_amount - discount_amount - returns_amount - net_sales_amount) > 0.05) AS arithmetic_violations_count,
         (SELECT count(*) FROM invoice_lines WHERE product_id NOT IN (SELECT product_id FROM products)) AS missing_referential_keys_count
)
SELECT *, round(greatest(0, 100 - 500.0 * (duplicate_lines_count + unflagged_returns_count
          + arithmetic_violations_count + missing_referential_keys_count) / greatest(total_sales_rows, 1)), 1) AS health_score_pct
FROM s
""".format(
    dup=DQ_DUPLICATES_SQL,
    ret=DQ_RETURNS_SQL,
    div=DQ_PRICE_COST_DIVERGENCE_SQL,
    reb=DQ_REBATE_OUTLIERS_SQL,
)

# Item ids and entity columns of the unified audit list (free text is not compared).
DQ_ITEMS_SQL = """
WITH u AS (
  SELECT 'DUP' AS p, 'Duplicate Transaction' AS category, 'HIGH' AS severity, invoice_line_id AS entity_id,
         order_id, customer_id, product_id, impact_usd FROM ({dup})
  UNION ALL SELECT 'RET', 'Unflagged Return', 'MEDIUM', transaction_id, order_id, customer_id, product_id, impact_usd FROM ({ret})
  UNION ALL SELECT 'DIV', 'Price-Cost Divergence', 'HIGH', product_id, 'N/A', 'N/A', product_id, impact_usd FROM ({div})
  UNION ALL SELECT 'REB', 'Rebate Outlier', 'HIGH', customer_id, 'N/A', customer_id, 'N/A', impact_usd FROM ({reb})
)
SELECT p || '-' || lpad(CAST(row_number() OVER (PARTITION BY category ORDER BY entity_id) AS VARCHAR), 3, '0') AS item_id,
       category, severity, entity_id, order_id, customer_id, product_id, CAST(impact_usd AS DOUBLE) AS impact_usd
FROM u
""".format(
    dup=DQ_DUPLICATES_SQL,
    ret=DQ_RETURNS_SQL,
    div=DQ_PRICE_COST_DIVERGENCE_SQL,
    reb=DQ_REBATE_OUTLIERS_SQL,
)

ORPHAN_COUNTS_SQL = """
SELECT 'no_product' AS "check", (SELECT count(*) FROM invoice_lines WHERE product_id NOT IN (SELECT product_id FROM products)) AS rows
UNION ALL SELECT 'no_customer', (SELECT count(*) FROM invoice_lines WHERE customer_id NOT IN (SELECT customer_id FROM accounts))
UNION ALL SELECT 'no_cost_row', (SELECT count(*) FROM invoice_lines WHERE quantity_sold > 0
    AND transaction_id NOT IN (SELECT transaction_id FROM cost_lines))
UNION ALL SELECT 'no_freight', (SELECT count(*) FROM invoice_lines WHERE quantity_sold > 0
    AND order_id NOT IN (SELECT order_id FROM shipments))
UNION ALL SELECT 'no_rebate_contract', (SELECT count(*) FROM invoice_lines
    WHERE customer_id NOT IN (SELECT customer_id FROM rebate_programs))
UNION ALL SELECT 'no_sales_rep', (SELECT count(*) FROM invoice_lines WHERE sales_rep_id IS NULL
    OR sales_rep_id NOT IN (SELECT sales_rep_id FROM sales_reps))
"""

COST_SPIKE_PASSTHROUGH_SQL = LINE_MARGIN_CTE + """,
m AS (
  SELECT product_id, period, sum(net_sales_amount) / NULLIF(sum(quantity_sold), 0) AS unit_price,
         sum(material_cost) / NULLIF(sum(quantity_sold), 0) AS unit_material_cost
  FROM lm GROUP BY ALL
),
p AS (
  SELECT cur.*, prev.period AS previous_period,
         100.0 * (cur.unit_material_cost - prev.unit_material_cost) / NULLIF(prev.unit_material_cost, 0) AS cost_change_pct,
         100.0 * (cur.unit_price - prev.unit_price) / NULLIF(prev.unit_price, 0) AS price_change_pct
  FROM m cur JOIN m prev ON prev.product_id = cur.product_id
   AND prev.period = (SELECT max(x.period) FROM m x WHERE x.product_id = cur.product_id AND x.period < cur.period)
)
SELECT product_id, period, previous_period, unit_price, unit_material_cost, cost_change_pct, price_change_pct
FROM p WHERE cost_change_pct > 10 AND price_change_pct < 0.5 * cost_change_pct
"""
