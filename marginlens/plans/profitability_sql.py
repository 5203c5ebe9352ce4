"""Reference SQL (DuckDB dialect) for customer net margin, the quarantine load and revenue after close, used by the tests."""

from marginlens.plans.semantic_sql import LINE_MARGIN_CTE

CUSTOMER_NET_MARGIN_SQL = LINE_MARGIN_CTE + """,
c AS (
  SELECT cl.transaction_id, cl.plant_id, strftime(production_date, '%Y-%m') AS m,
         CAST(units_produced AS DOUBLE) AS u, COALESCE(machine_hours, 0) AS h,
         CAST(material_cost + labor_cost AS DOUBLE) * CAST(scrap_rate AS DOUBLE) AS scrap
  FROM cost_lines cl
),
borne AS (
  SELECT c.transaction_id, scrap,
         COALESCE((SELECT CAST(sum(overhead_pool_usd) AS DOUBLE) FROM overhead_pools p
                   WHERE p.plant_id = c.plant_id AND strftime(p.month, '%Y-%m') = c.m), 0) AS pool,
         u / NULLIF(sum(u) OVER w, 0) AS unit_share, h / NULLIF(sum(h) OVER w, 0) AS hour_share
  FROM c WINDOW w AS (PARTITION BY plant_id, m)
),
k AS (
  SELECT customer_id, CAST(sum(net_sales_amount) AS DOUBLE) AS net_revenue, sum(contribution_margin) AS contribution,
         sum(scrap) AS scrap_cost, sum(COALESCE(pool * unit_share, 0)) AS oh_units, sum(COALESCE(pool * hour_share, 0)) AS oh_hours
  FROM lm JOIN borne ON borne.transaction_id = lm.transaction_id GROUP BY customer_id
)
SELECT *, contribution - oh_units AS net_margin_units, contribution - oh_hours AS net_margin_hours,
       100 * (contribution - oh_units) / NULLIF(net_revenue, 0) AS net_margin_pct_units,
       100 * (contribution - oh_hours) / NULLIF(net_revenue, 0) AS net_margin_pct_hours
FROM k
"""

QUARANTINE_LOAD_SQL = """
WITH late AS (SELECT * FROM cost_lines WHERE production_date > DATE '2025-12-31'),
bad AS (
  SELECT transaction_id, 'no_future_sales' AS reason FROM invoice_lines WHERE transaction_date > DATE '2025-12-31'
  UNION SELECT transaction_id, 'net_ties' FROM invoice_lines
    WHERE quantity_sold > 0 AND abs(gross_sales_amount - discount_amount - returns_amount - net_sales_amount) > 0.05
  UNION SELECT transaction_id, 'line_has_product' FROM invoice_lines WHERE product_id NOT IN (SELECT product_id FROM products)
  UNION SELECT transaction_id, 'line_has_customer' FROM invoice_lines WHERE customer_id NOT IN (SELECT customer_id FROM accounts)
  UNION SELECT transaction_id, 'positive_line_has_cost' FROM invoice_lines WHERE quantity_sold > 0 AND transaction_id NOT IN
    (SELECT transaction_id FROM cost_lines WHERE production_date <= DATE '2025-12-31')
  UNION SELECT transaction_id, 'one_customer_per_order' FROM invoice_lines WHERE order_id IN
    (SELECT order_id FROM invoice_lines GROUP BY order_id HAVING count(DISTINCT customer_id) > 1)
)
SELECT 'cost_lines' AS table_name, transaction_id AS record_id, count(*) AS copies, ['no_future_production'] AS reasons
FROM late GROUP BY transaction_id
UNION ALL
SELECT 'invoice_lines', b.transaction_id, (SELECT count(*) FROM invoice_lines i WHERE i.transaction_id = b.transaction_id),
       list_sort(list(b.reason))
FROM bad b GROUP BY b.transaction_id
"""

REVENUE_AFTER_CLOSE_SQL = """
WITH sales AS (
  SELECT DISTINCT i.* FROM invoice_lines i
  WHERE quantity_sold > 0 AND transaction_id = (
    SELECT min(transaction_id) FROM invoice_lines j WHERE j.quantity_sold > 0 AND j.invoice_line_id = i.invoice_line_id)
),
placed AS (
  SELECT transaction_date AS sold, COALESCE(posting_date, transaction_date) AS known, net_sales_amount AS s, 0 AS r FROM sales
  UNION ALL
  SELECT COALESCE((SELECT any_value(transaction_date) FROM sales WHERE sales.transaction_id || '-R' = b.transaction_id),
                  transaction_date), COALESCE(posting_date, transaction_date), 0, net_sales_amount
  FROM (SELECT DISTINCT * FROM invoice_lines WHERE quantity_sold < 0) b
),
m AS (
  SELECT strftime(sold, '%Y-%m') AS sale_period,
         greatest(0, datediff('month', date_trunc('month', sold), date_trunc('month', known))) AS months_after,
         sum(s) AS sales, sum(r) AS returns
  FROM placed GROUP BY ALL
)
SELECT sale_period, CAST(months_after AS INTEGER) AS months_after, sales, returns,
       sum(sales + returns) OVER (PARTITION BY sale_period ORDER BY months_after) AS known_net,
       100.0 * CAST(sum(sales + returns) OVER (PARTITION BY sale_period ORDER BY months_after) AS DOUBLE)
         / NULLIF(CAST(sum(sales + returns) OVER (PARTITION BY sale_period) AS DOUBLE), 0) AS known_pct
FROM m
"""
