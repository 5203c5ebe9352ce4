"""Reference SQL (DuckDB dialect) for the default variance (the two latest periods up to 2025-12), used by the tests.

Written with a full outer join of the A and B slice sums and the per-slice
mix formula, independently of the one-aggregate Spark plan.
"""

from marginlens.plans.semantic_sql import LINE_MARGIN_CTE

VARIANCE_PERIODS_SQL = LINE_MARGIN_CTE + """
SELECT period, CAST(row_number() OVER (ORDER BY period) AS INTEGER) AS position
FROM (SELECT DISTINCT period FROM lm)
"""

_PAIR = LINE_MARGIN_CTE + """,
pb AS (SELECT max(period) AS p FROM lm WHERE period <= '2025-12'),
pa AS (SELECT max(period) AS p FROM lm WHERE period < (SELECT p FROM pb)),
sa AS (
  SELECT product_id, product_category, customer_segment, sales_region,
         sum(quantity_sold) q, sum(net_sales_amount) n, sum(material_cost + labor_cost) c,
         COALESCE(sum(freight_cost), 0) f, sum(rebate_amount) r, COALESCE(sum(contribution_margin), 0) m
  FROM lm WHERE period = (SELECT p FROM pa) GROUP BY ALL
),
sb AS (
  SELECT product_id, product_category, customer_segment, sales_region,
         sum(quantity_sold) q, sum(net_sales_amount) n, sum(material_cost + labor_cost) c,
         COALESCE(sum(freight_cost), 0) f, sum(rebate_amount) r, COALESCE(sum(contribution_margin), 0) m
  FROM lm WHERE period = (SELECT p FROM pb) GROUP BY ALL
),
sl AS (
  SELECT COALESCE(sa.product_id, sb.product_id) AS product_id,
         COALESCE(sa.product_category, sb.product_category) AS product_category,
         COALESCE(sa.customer_segment, sb.customer_segment) AS customer_segment,
         COALESCE(sa.sales_region, sb.sales_region) AS sales_region,
         COALESCE(sa.q, 0) qty_a, COALESCE(CAST(sa.n AS DOUBLE), 0) net_a, COALESCE(CAST(sa.c AS DOUBLE), 0) cogs_a,
         COALESCE(sa.f, 0) freight_a, COALESCE(sa.r, 0) rebates_a, COALESCE(sa.m, 0) cm_a,
         COALESCE(sb.q, 0) qty_b, COALESCE(CAST(sb.n AS DOUBLE), 0) net_b, COALESCE(CAST(sb.c AS DOUBLE), 0) cogs_b,
         COALESCE(sb.f, 0) freight_b, COALESCE(sb.r, 0) rebates_b, COALESCE(sb.m, 0) cm_b
  FROM sa FULL OUTER JOIN sb
    ON sa.product_id = sb.product_id AND sa.product_category = sb.product_category
   AND sa.customer_segment = sb.customer_segment AND sa.sales_region = sb.sales_region
),
u AS (
  SELECT sl.*,
    CASE WHEN qty_a > 0 THEN net_a / qty_a ELSE 0 END pa_, CASE WHEN qty_a > 0 THEN cogs_a / qty_a ELSE 0 END ca_,
    CASE WHEN qty_a > 0 THEN freight_a / qty_a ELSE 0 END fa_, CASE WHEN qty_a > 0 THEN rebates_a / qty_a ELSE 0 END ra_
  FROM sl
),
u2 AS (
  SELECT u.*, pa_ - ca_ - fa_ - ra_ AS ma_,
    CASE WHEN qty_b > 0 THEN net_b / qty_b ELSE pa_ END pb_, CASE WHEN qty_b > 0 THEN cogs_b / qty_b ELSE ca_ END cb_,
    CASE WHEN qty_b > 0 THEN freight_b / qty_b ELSE fa_ END fb_, CASE WHEN qty_b > 0 THEN rebates_b / qty_b ELSE ra_ END rb_
  FROM u
),
tot AS (SELECT sum(qty_a) QA, sum(qty_b) QB, sum(cm_a) CMA, sum(cm_b) CMB, sum(net_a) NA, sum(net_b) NB FROM sl),
terms AS (
  SELECT u2.*,
    CASE WHEN tot.QA > 0 THEN (qty_b - tot.QB * qty_a / tot.QA) * ma_ ELSE qty_b * ma_ END AS mix_t,
    qty_b * (pb_ - pa_) AS price_t, -qty_b * (cb_ - ca_) AS cost_t,
    -qty_b * (fb_ - fa_) AS freight_t, -qty_b * (rb_ - ra_) AS rebate_t
  FROM u2, tot
),
comp AS (
  SELECT round(sum(price_t), 2) price,
         round(CASE WHEN any_value(tot.QA) > 0 THEN (any_value(tot.QB) - any_value(tot.QA)) * any_value(tot.CMA) / any_value(tot.QA) ELSE 0 END, 2) volume,
         round(sum(cost_t), 2) input_cost, round(sum(freight_t), 2) freight, round(sum(rebate_t), 2) rebate,
         sum(mix_t) mix_unplugged, round(any_value(tot.CMB) - any_value(tot.CMA), 2) total,
         any_value(tot.CMA) CMA, any_value(tot.CMB) CMB, any_value(tot.QA) QA, any_value(tot.QB) QB,
         any_value(tot.NA) NA, any_value(tot.NB) NB
  FROM terms, tot
),
compm AS (SELECT comp.*, total - (price + volume + input_cost + freight + rebate) AS mix FROM comp)
"""

VARIANCE_SLICES_SQL = _PAIR + "SELECT * FROM sl"

VARIANCE_STATUS_SQL = _PAIR + """
SELECT (SELECT p FROM pa) AS period_a, (SELECT p FROM pb) AS period_b,
       CASE WHEN (SELECT count(*) FROM lm WHERE period = (SELECT p FROM pa)) > 0
             AND (SELECT count(*) FROM lm WHERE period = (SELECT p FROM pb)) > 0 THEN 'ok' ELSE 'error' END AS status,
       CASE WHEN (SELECT count(*) FROM lm WHERE period = (SELECT p FROM pa)) > 0
             AND (SELECT count(*) FROM lm WHERE period = (SELECT p FROM pb)) > 0 THEN ''
            ELSE 'no sales in one of the periods' END AS message
"""

VARIANCE_COMPONENTS_SQL = _PAIR + """
SELECT 'price' AS component, price AS amount FROM compm
UNION ALL SELECT 'volume', volume FROM compm
UNION ALL SELECT 'input_cost', input_cost FROM compm
UNION ALL SELECT 'freight', freight FROM compm
UNION ALL SELECT 'rebate', rebate FROM compm
UNION ALL SELECT 'mix', mix FROM compm
UNION ALL SELECT 'cost_to_serve', freight + rebate FROM compm
UNION ALL SELECT 'total', total FROM compm
UNION ALL SELECT 'mix_unplugged', mix_unplugged FROM compm
UNION ALL SELECT 'residual', mix - mix_unplugged FROM compm
"""

VARIANCE_BRIDGE_SQL = _PAIR + """
SELECT 1 AS step, 'Baseline (' || (SELECT p FROM pa) || ')' AS name, round(CMA, 2) AS amount, 'total' AS kind FROM compm
UNION ALL SELECT 2, 'Selling Price', price, 'relative' FROM compm
UNION ALL SELECT 3, 'Order Volume', volume, 'relative' FROM compm
UNION ALL SELECT 4, 'Product / Customer Mix', mix, 'relative' FROM compm
UNION ALL SELECT 5, 'Direct Input Cost (COGS)', input_cost, 'relative' FROM compm
UNION ALL SELECT 6, 'Outbound Freight', freight, 'relative' FROM compm
UNION ALL SELECT 7, 'Off-Invoice Rebates', rebate, 'relative' FROM compm
UNION ALL SELECT 8, 'Final (' || (SELECT p FROM pb) || ')', round(CMB, 2), 'total' FROM compm
"""

VARIANCE_SKU_DRIVERS_SQL = _PAIR + """
SELECT t.product_id, p.product_name, p.product_category, sum(qty_a) AS qty_a, sum(qty_b) AS qty_b,
       sum(price_t) AS price, sum(cost_t) AS input_cost, sum(mix_t) AS mix, sum(freight_t) AS freight,
       sum(rebate_t) AS rebate
FROM terms t LEFT JOIN products p ON p.product_id = t.product_id
GROUP BY t.product_id, p.product_name, p.product_category
"""

VARIANCE_TOP_DRIVERS_SQL = """
WITH d AS ({drivers}),
l AS (
  SELECT 'price' AS component, product_id, product_name, price AS amount FROM d
  UNION ALL SELECT 'input_cost', product_id, product_name, input_cost FROM d
  UNION ALL SELECT 'mix', product_id, product_name, mix FROM d
)
SELECT component, rank, product_id, product_name, amount FROM (
  SELECT l.*, CAST(row_number() OVER (PARTITION BY component ORDER BY abs(amount) DESC, product_id) AS INTEGER) AS rank
  FROM l
) WHERE rank <= 5
""".format(drivers=VARIANCE_SKU_DRIVERS_SQL)

VARIANCE_SUMMARY_SQL = _PAIR + """
SELECT (SELECT p FROM pa) AS period_a, (SELECT p FROM pb) AS period_b,
       round(CMA, 2) AS baseline_contribution_margin, round(NA, 2) AS baseline_net_sales,
       round(QA, 0) AS baseline_volume_units, round(CMB, 2) AS comparison_contribution_margin,
       round(NB, 2) AS comparison_net_sales, round(QB, 0) AS comparison_volume_units,
       total AS total_margin_variance,
       COALESCE(round(100.0 * total / NULLIF(abs(CMA), 0), 2), 0) AS variance_pct
FROM compm
"""

VARIANCE_ALL_PAIRS_SQL = LINE_MARGIN_CTE + """,
per AS (SELECT period, row_number() OVER (ORDER BY period) AS pos FROM (SELECT DISTINCT period FROM lm)),
pairs AS (SELECT a.period AS period_a, b.period AS period_b FROM per a JOIN per b ON b.pos = a.pos + 1),
s AS (
  SELECT period, product_id, product_category, customer_segment, sales_region,
         sum(quantity_sold) q, CAST(sum(net_sales_amount) AS DOUBLE) n,
         CAST(sum(material_cost + labor_cost) AS DOUBLE) c, COALESCE(sum(freight_cost), 0) f,
         sum(rebate_amount) r, COALESCE(sum(contribution_margin), 0) m
  FROM lm GROUP BY ALL
),
keys AS (
  SELECT DISTINCT pr.period_a, pr.period_b, s.product_id, s.product_category, s.customer_segment, s.sales_region
  FROM pairs pr JOIN s ON s.period = pr.period_a OR s.period = pr.period_b
),
sl AS (
  SELECT k.period_a, k.period_b,
         COALESCE(sa.q, 0) qa, COALESCE(sa.n, 0) na, COALESCE(sa.c, 0) ca, COALESCE(sa.f, 0) fa,
         COALESCE(sa.r, 0) ra, COALESCE(sa.m, 0) cma,
         COALESCE(sb.q, 0) qb, COALESCE(sb.n, 0) nb, COALESCE(sb.c, 0) cb, COALESCE(sb.f, 0) fb,
         COALESCE(sb.r, 0) rb, COALESCE(sb.m, 0) cmb
  FROM keys k
  LEFT JOIN s sa ON sa.period = k.period_a AND sa.product_id = k.product_id
       AND sa.product_category = k.product_category AND sa.customer_segment = k.customer_segment
       AND sa.sales_region = k.sales_region
  LEFT JOIN s sb ON sb.period = k.period_b AND sb.product_id = k.product_id
       AND sb.product_category = k.product_category AND sb.customer_segment = k.customer_segment
       AND sb.sales_region = k.sales_region
),
u AS (
  SELECT sl.*,
    CASE WHEN qa > 0 THEN na / qa ELSE 0 END pa_, CASE WHEN qa > 0 THEN ca / qa ELSE 0 END ca_,
    CASE WHEN qa > 0 THEN fa / qa ELSE 0 END fa_, CASE WHEN qa > 0 THEN ra / qa ELSE 0 END ra_
  FROM sl
),
u2 AS (
  SELECT u.*, pa_ - ca_ - fa_ - ra_ AS ma_,
    CASE WHEN qb > 0 THEN nb / qb ELSE pa_ END pb_, CASE WHEN qb > 0 THEN cb / qb ELSE ca_ END cb_,
    CASE WHEN qb > 0 THEN fb / qb ELSE fa_ END fb_, CASE WHEN qb > 0 THEN rb / qb ELSE ra_ END rb_
  FROM u
),
tot AS (
  SELECT period_a, period_b, sum(qa) TQA, sum(qb) TQB, sum(cma) TCMA, sum(cmb) TCMB FROM sl GROUP BY ALL
),
terms AS (
  SELECT u2.period_a, u2.period_b,
    CASE WHEN t.TQA > 0 THEN (qb - t.TQB * qa / t.TQA) * ma_ ELSE qb * ma_ END AS mix_t,
    qb * (pb_ - pa_) AS price_t, -qb * (cb_ - ca_) AS cost_t, -qb * (fb_ - fa_) AS freight_t,
    -qb * (rb_ - ra_) AS rebate_t
  FROM u2 JOIN tot t ON t.period_a = u2.period_a AND t.period_b = u2.period_b
),
comp AS (
  SELECT t.period_a, t.period_b, t.TCMA, t.TCMB,
         round(sum(price_t), 2) price,
         round(CASE WHEN t.TQA > 0 THEN (t.TQB - t.TQA) * t.TCMA / t.TQA ELSE 0 END, 2) volume,
         round(sum(cost_t), 2) input_cost, round(sum(freight_t), 2) freight, round(sum(rebate_t), 2) rebate,
         sum(mix_t) mix_unplugged, round(t.TCMB - t.TCMA, 2) total
  FROM terms x JOIN tot t ON t.period_a = x.period_a AND t.period_b = x.period_b
  GROUP BY t.period_a, t.period_b, t.TCMA, t.TCMB, t.TQA, t.TQB
)
SELECT period_a, period_b, round(TCMA, 2) cm_a, round(TCMB, 2) cm_b, price, volume,
       total - (price + volume + input_cost + freight + rebate) AS mix, input_cost, freight, rebate, mix_unplugged
FROM comp
"""
