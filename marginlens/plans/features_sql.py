"""Reference SQL (DuckDB dialect) for demand features and the naive scenario, used by the tests."""

from marginlens.plans.semantic_sql import LINE_MARGIN_CTE

MONTHLY_DEMAND_CTE = LINE_MARGIN_CTE + """,
md0 AS (
  SELECT period, product_category, product_id, product_name, unit_weight_g, cube_index, customer_segment, sales_region,
         sum(quantity_sold) AS quantity_sold, sum(gross_sales_amount) AS gross_sales,
         sum(discount_amount) AS discount_amount, sum(net_sales_amount) AS net_sales,
         sum(material_cost) AS material_cost, sum(labor_cost) AS labor_cost, sum(machine_hours) AS machine_hours,
         sum(freight_cost) AS freight_cost, sum(rebate_amount) AS rebate_amount
  FROM lm GROUP BY ALL
),
md AS (
  SELECT period, product_category, product_id, product_name, unit_weight_g, cube_index, customer_segment, sales_region,
         CAST(substr(period, 1, 4) AS INTEGER) AS year, CAST(substr(period, 6, 2) AS INTEGER) AS month,
         CAST((CAST(substr(period, 6, 2) AS INTEGER) - 1) // 3 + 1 AS INTEGER) AS quarter,
         quantity_sold, gross_sales, discount_amount, net_sales, material_cost, labor_cost, machine_hours,
         freight_cost, rebate_amount,
         net_sales / NULLIF(quantity_sold, 0) AS realized_unit_price,
         100.0 * discount_amount / NULLIF(gross_sales, 0) AS discount_pct,
         material_cost / NULLIF(quantity_sold, 0) AS material_cost_per_unit,
         labor_cost / NULLIF(quantity_sold, 0) AS labor_cost_per_unit,
         machine_hours / NULLIF(quantity_sold, 0) AS machine_hours_per_unit,
         freight_cost / NULLIF(quantity_sold, 0) AS freight_cost_per_unit,
         rebate_amount / NULLIF(net_sales, 0) AS rebate_rate
  FROM md0
)
"""

MONTHLY_DEMAND_SQL = MONTHLY_DEMAND_CTE + "SELECT * FROM md"

FEATURES_CTE = MONTHLY_DEMAND_CTE + """,
w AS (
  SELECT md.*,
    lag(quantity_sold, 1) OVER s AS l1, lag(quantity_sold, 2) OVER s AS l2, lag(quantity_sold, 3) OVER s AS l3,
    avg(quantity_sold) OVER (s ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rm,
    stddev_samp(quantity_sold) OVER (s ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rs
  FROM md
  WINDOW s AS (PARTITION BY product_id, customer_segment, sales_region ORDER BY period)
),
cm AS (SELECT product_category, median(quantity_sold) AS m FROM md GROUP BY product_category),
feat AS (
  SELECT w.period, w.product_category, product_id, product_name, unit_weight_g, cube_index, customer_segment,
         sales_region, year, month, quarter, quantity_sold, gross_sales, discount_amount, net_sales,
         material_cost, labor_cost, machine_hours, freight_cost, rebate_amount, realized_unit_price, discount_pct,
         COALESCE(material_cost_per_unit, 0.02) AS material_cost_per_unit,
         COALESCE(labor_cost_per_unit, 0.01) AS labor_cost_per_unit,
         COALESCE(machine_hours_per_unit, 0.0001) AS machine_hours_per_unit,
         COALESCE(freight_cost_per_unit, 0.005) AS freight_cost_per_unit,
         COALESCE(rebate_rate, 0.03) AS rebate_rate,
         COALESCE(l1, cm.m, (SELECT median(quantity_sold) FROM md)) AS lag_1_volume,
         COALESCE(l2, cm.m, (SELECT median(quantity_sold) FROM md)) AS lag_2_volume,
         COALESCE(l3, cm.m, (SELECT median(quantity_sold) FROM md)) AS lag_3_volume,
         COALESCE(rm, cm.m, (SELECT median(quantity_sold) FROM md)) AS rolling_mean_3m,
         COALESCE(rs, 0) AS rolling_std_3m
  FROM w LEFT JOIN cm ON cm.product_category = w.product_category
)
"""

DEMAND_FEATURES_SQL = FEATURES_CTE + "SELECT * FROM feat"

TRAIN_VALID_SPLIT_SQL = FEATURES_CTE + """,
p AS (SELECT DISTINCT period FROM feat WHERE period <= '2025-12'),
v AS (SELECT count(*) AS n, (SELECT period FROM p ORDER BY period DESC LIMIT 1 OFFSET 2) AS first_valid FROM p)
SELECT product_id, customer_segment, sales_region, period,
       CASE WHEN n <= 4 THEN 'both' WHEN period >= first_valid THEN 'valid' ELSE 'train' END AS split
FROM feat, v
"""

HISTORY_SERIES_SQL = MONTHLY_DEMAND_CTE + """
SELECT period, sum(quantity_sold) AS quantity_sold, sum(net_sales) AS net_sales, sum(gross_sales) AS gross_sales
FROM md GROUP BY period
"""

LATEST_SERIES_STATE_SQL = FEATURES_CTE + "SELECT * FROM feat WHERE period = (SELECT max(period) FROM feat WHERE period <= '2025-12')"

SCENARIO_CTE = FEATURES_CTE + """,
pool AS (
  SELECT COALESCE(CAST(sum(overhead_pool_usd) AS DOUBLE) / NULLIF(count(DISTINCT month), 0), 75432.0) AS p
  FROM overhead_pools
),
s0 AS (
  SELECT product_id, customer_segment, sales_region, product_category,
         strftime(CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS period,
         greatest(0, rolling_mean_3m) AS units, realized_unit_price AS price,
         least(greatest(discount_pct, 0), 50) AS disc,
         material_cost_per_unit AS mr, labor_cost_per_unit AS lr, freight_cost_per_unit AS fr,
         rebate_rate AS rr, machine_hours_per_unit AS hr
  FROM feat WHERE period = (SELECT max(period) FROM feat WHERE period <= '2025-12')
),
s1 AS (
  SELECT *, units * price AS net_sales, units * mr + units * lr AS cogs, units * fr AS freight,
         units * price * rr AS rebate, units * hr AS machine_hours
  FROM s0
),
s2 AS (
  SELECT *, net_sales / least(greatest(1 - disc / 100.0, 0.1), 1) AS gross_sales,
         net_sales - cogs - freight - rebate AS contribution_margin,
         (SELECT p FROM pool) * units / ((SELECT sum(units) FROM s1) + 1e-8) AS oh_units,
         (SELECT p FROM pool) * machine_hours / ((SELECT sum(machine_hours) FROM s1) + 1e-8) AS oh_hours
  FROM s1
),
scen AS (
  SELECT product_id, customer_segment, sales_region, product_category, period, units, price, net_sales,
         gross_sales, gross_sales - net_sales AS discount_amount, cogs, freight, rebate, contribution_margin,
         machine_hours, oh_units, oh_hours, contribution_margin - oh_units AS net_margin_units,
         contribution_margin - oh_hours AS net_margin_hours
  FROM s2
)
"""

SCENARIO_NAIVE_SQL = SCENARIO_CTE + "SELECT * FROM scen"

CVP_CTE = SCENARIO_CTE + """,
t AS (
  SELECT greatest(COALESCE(sum(units), 0), 1) AS q, COALESCE(sum(net_sales), 0) AS n,
         COALESCE(sum(cogs + freight + rebate), 0) AS v, COALESCE(sum(oh_units), 0) AS f FROM scen
),
be AS (
  SELECT q AS units, n / q AS avg_price_per_unit, v / q AS avg_var_cost_per_unit, f AS fixed_overhead,
         n / q - v / q AS cm_per_unit,
         CASE WHEN n / q > 0 THEN 100.0 * (n / q - v / q) / (n / q) ELSE 0 END AS cm_ratio_pct,
         CASE WHEN n / q - v / q > 0.001 THEN f / (n / q - v / q) ELSE 0 END AS break_even_units
  FROM t
),
be2 AS (
  SELECT *, CASE WHEN cm_per_unit > 0.001 THEN break_even_units * avg_price_per_unit ELSE 0 END AS break_even_revenue,
         CASE WHEN cm_per_unit > 0.001 THEN units - break_even_units ELSE 0 END AS margin_of_safety_units,
         CASE WHEN cm_per_unit > 0.001 THEN 100.0 * (units - break_even_units) / units ELSE 0 END AS margin_of_safety_pct
  FROM be
)
"""

CVP_BREAK_EVEN_SQL = CVP_CTE + "SELECT * FROM be2"

CVP_CURVE_SQL = CVP_CTE + """
SELECT CAST(k AS INTEGER) AS point, k * m / 24.0 AS units, k * m / 24.0 * avg_price_per_unit AS revenue,
       fixed_overhead + k * m / 24.0 * avg_var_cost_per_unit AS total_cost, fixed_overhead AS fixed_cost,
       k * m / 24.0 * avg_price_per_unit - (fixed_overhead + k * m / 24.0 * avg_var_cost_per_unit) AS net_profit
FROM (SELECT be2.*, floor(round(greatest(1.5 * units, 1.3 * break_even_units, 10000), 6)) AS m FROM be2),
     range(0, 25) r(k)
"""

PROFIT_TREND_SQL = LINE_MARGIN_CTE + """,
wf AS (SELECT period, sum(contribution_margin) AS cm FROM lm GROUP BY period),
pl AS (SELECT strftime(month, '%Y-%m') AS period, CAST(sum(overhead_pool_usd) AS DOUBLE) AS pool FROM overhead_pools GROUP BY 1),
x AS (
  SELECT row_number() OVER (ORDER BY wf.period) - 1 AS t, cm, cm - COALESCE(pl.pool, 0) AS net
  FROM wf LEFT JOIN pl ON pl.period = wf.period
)
SELECT count(*) AS periods,
       CASE WHEN count(*) >= 2 THEN regr_slope(cm, t) END AS cm_slope,
       CASE WHEN count(*) >= 2 THEN regr_r2(cm, t) END AS cm_r2,
       CASE WHEN count(*) >= 2 THEN regr_slope(net, t) END AS net_slope,
       CASE WHEN count(*) >= 2 THEN regr_r2(net, t) END AS net_r2
FROM x
"""

FORECAST_TIMELINE_NAIVE_SQL = SCENARIO_CTE + """,
h AS (SELECT period, sum(quantity_sold) AS q FROM md GROUP BY period)
SELECT period, q AS actual_units, CASE WHEN period = (SELECT max(period) FROM h) THEN q END AS forecast_units,
       false AS is_forecast
FROM h
UNION ALL
SELECT period, NULL, sum(units), true FROM scen GROUP BY period
"""
