"""Reference SQL (DuckDB dialect) for the cost-driver and accrual jobs, used by the tests."""

from marginlens.plans.semantic_sql import LINE_MARGIN_CTE

STANDARD_COST_CHECK_SQL = """
SELECT k.transaction_id, k.product_id, k.material_id, CAST(m.cost_per_kg AS DOUBLE) AS price_per_kg,
       k.material_kg * CAST(m.cost_per_kg AS DOUBLE) AS standard_material_cost,
       CAST(k.material_cost AS DOUBLE) AS material_cost,
       CAST(k.material_cost AS DOUBLE) - k.material_kg * CAST(m.cost_per_kg AS DOUBLE) AS material_variance,
       k.units_produced * p.unit_weight_g / 1000.0 AS expected_kg,
       k.material_kg - k.units_produced * p.unit_weight_g / 1000.0 AS kg_variance
FROM cost_lines k
LEFT JOIN material_prices m ON m.material = k.material_id AND m.month = date_trunc('month', k.production_date)
LEFT JOIN products p ON p.product_id = k.product_id
"""

ORDER_FREIGHT_CHECK_SQL = LINE_MARGIN_CTE + """,
oc AS (
  SELECT c.order_id, sum(c.quantity_sold * p.unit_weight_g / 1000.0 * p.cube_index) AS order_cube
  FROM clean c JOIN products p ON p.product_id = c.product_id GROUP BY c.order_id
),
sh AS (SELECT order_id, CAST(sum(freight_cost) AS DOUBLE) AS billed, count(*) AS n FROM shipments GROUP BY order_id)
SELECT oc.order_id, order_cube, order_cube * 0.085 AS expected_freight, sh.billed AS billed_freight,
       COALESCE(sh.n, 0) AS shipment_rows, sh.billed - order_cube * 0.085 AS difference
FROM oc LEFT JOIN sh ON sh.order_id = oc.order_id
"""

REBATE_ACCRUAL_SQL = LINE_MARGIN_CTE + """
SELECT c.customer_id, CAST(date_trunc('month', c.transaction_date) AS DATE) AS period,
       CAST(sum(c.net_sales_amount) AS DOUBLE) AS net_sales, CAST(any_value(r.rebate_rate) AS DOUBLE) AS rebate_rate,
       CAST(round(sum(c.net_sales_amount) * any_value(r.rebate_rate), 2) AS DOUBLE) AS rebate_amount,
       any_value(r.rebate_program_id) AS rebate_program_id
FROM clean c JOIN rebate_programs r ON r.customer_id = c.customer_id
GROUP BY c.customer_id, date_trunc('month', c.transaction_date)
"""

COMMISSION_ACCRUAL_SQL = LINE_MARGIN_CTE + """
SELECT c.sales_rep_id, CAST(date_trunc('month', c.transaction_date) AS DATE) AS period,
       CAST(sum(c.net_sales_amount) AS DOUBLE) AS net_sales,
       CAST(any_value(s.commission_rate) AS DOUBLE) AS commission_rate,
       CAST(round(sum(c.net_sales_amount) * any_value(s.commission_rate), 2) AS DOUBLE) AS commission_amount
FROM clean c JOIN sales_reps s ON s.sales_rep_id = c.sales_rep_id
GROUP BY c.sales_rep_id, date_trunc('month', c.transaction_date)
"""

MATERIAL_PRICE_INDEX_SQL = """
SELECT m.material, m.month, CAST(m.cost_per_kg AS DOUBLE) AS cost_per_kg,
       100.0 * CAST(m.cost_per_kg AS DOUBLE) / (SELECT CAST(f.cost_per_kg AS DOUBLE) FROM material_prices f
           WHERE f.material = m.material ORDER BY f.month LIMIT 1) AS index_value,
       (SELECT max(x.month) FROM material_prices x WHERE x.material = m.material AND x.month < m.month) AS previous_month,
       100.0 * (CAST(m.cost_per_kg AS DOUBLE) / (SELECT CAST(y.cost_per_kg AS DOUBLE) FROM material_prices y
           WHERE y.material = m.material AND y.month < m.month ORDER BY y.month DESC LIMIT 1) - 1) AS mom_change_pct
FROM material_prices m
"""

PRODUCTION_ROLLUP_SQL = """
SELECT CAST(date_trunc('month', production_date) AS DATE) AS month, product_id, plant_id, count(*) AS cost_rows,
       CAST(sum(units_produced) AS BIGINT) AS units_produced, sum(material_kg) AS material_kg,
       sum(machine_hours) AS machine_hours, CAST(sum(material_cost) AS DOUBLE) AS material_cost,
       CAST(sum(labor_cost) AS DOUBLE) AS labor_cost
FROM cost_lines GROUP BY ALL
"""

CUSTOMER_TIERING_SQL = LINE_MARGIN_CTE + """,
rev AS (SELECT customer_id, CAST(sum(net_sales_amount) AS DOUBLE) AS net FROM clean GROUP BY customer_id),
r AS (
  SELECT a.customer_id, a.customer_segment, COALESCE(rev.net, 0) AS net_revenue,
         row_number() OVER (ORDER BY COALESCE(rev.net, 0) DESC, a.customer_id) - 1 AS i,
         count(*) OVER () AS n
  FROM accounts a LEFT JOIN rev ON rev.customer_id = a.customer_id
)
SELECT customer_id, net_revenue, CAST(i AS BIGINT) AS position,
       CASE WHEN i < 0.12 * n THEN 'Enterprise' WHEN i < 0.45 * n THEN 'Mid-Market' ELSE 'SMB' END AS tier,
       customer_segment,
       (CASE WHEN i < 0.12 * n THEN 'Enterprise' WHEN i < 0.45 * n THEN 'Mid-Market' ELSE 'SMB' END) <> customer_segment AS segment_changed
FROM r
"""

MONTHLY_OVERHEAD_POOL_SQL = """
SELECT COALESCE(CAST(sum(overhead_pool_usd) AS DOUBLE) / NULLIF(count(DISTINCT month), 0), 75432.0) AS monthly_pool,
       count(DISTINCT month) AS months
FROM overhead_pools
"""

OPEX_TO_REVENUE_SQL = LINE_MARGIN_CTE + """,
rev AS (SELECT period, sum(net_sales_amount) AS net_revenue FROM lm GROUP BY period),
sp AS (
  SELECT strftime(expense_date, '%Y-%m') AS period, expense_function, CAST(sum(expense_amount) AS DOUBLE) AS expense
  FROM opex_entries GROUP BY ALL
)
SELECT sp.period, expense_function, expense, rev.net_revenue, 100.0 * expense / NULLIF(rev.net_revenue, 0) AS expense_share_pct
FROM sp LEFT JOIN rev ON rev.period = sp.period
"""

OVERHEAD_POOL_GAPS_SQL = """
SELECT plant_id, strftime(production_date, '%Y-%m') AS period, count(*) AS cost_rows,
       CAST(sum(units_produced) AS BIGINT) AS units_produced, sum(machine_hours) AS machine_hours
FROM cost_lines k
WHERE NOT EXISTS (SELECT 1 FROM overhead_pools o WHERE o.plant_id = k.plant_id
                  AND strftime(o.month, '%Y-%m') = strftime(k.production_date, '%Y-%m'))
GROUP BY ALL
"""
