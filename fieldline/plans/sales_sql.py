"""Reference SQL (DuckDB dialect) for the sales reports; see ``facts_sql``."""

from .facts_sql import FACTS_CTE, KEPT_FORMS_CTE

# Sunday-start calendar row of the month (DuckDB numbers Sunday as 0)
WEEK_OF_MONTH = "CAST(floor((day({d}) + dayofweek(date_trunc('month', {d})) - 1) / 7) + 1 AS INTEGER)"

STORE_SALES_BY_SKU = "WITH " + FACTS_CTE + """
SELECT salerep_id, store_id, product_id, count(DISTINCT sales_code) AS n_orders,
       CAST(coalesce(sum(product_qty), 0) AS DECIMAL(18,2)) AS qty,
       CAST(coalesce(sum(product_total_money), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(pro_money_payment), 0) AS DECIMAL(18,2)) AS revenue_ck
FROM facts WHERE product_id IS NOT NULL
GROUP BY salerep_id, store_id, product_id"""

STORE_SALES_SUBTOTALS = "WITH " + FACTS_CTE + """,
f AS (
  SELECT st.suprsm_id AS rsm_id, st.supasm_id AS asm_id, facts.salerep_id, facts.store_id,
         product_total_money, pro_money_payment, product_qty
  FROM facts LEFT JOIN staff_u st ON facts.salerep_id = st.staff_id),
m AS (SELECT CAST(coalesce(sum(product_total_money), 0) AS DECIMAL(18,2)) AS revenue,
             CAST(coalesce(sum(pro_money_payment), 0) AS DECIMAL(18,2)) AS revenue_ck,
             CAST(coalesce(sum(product_qty), 0) AS DECIMAL(18,2)) AS qty FROM f)
SELECT 'store' AS level, rsm_id, asm_id, salerep_id, store_id,
       CAST(coalesce(sum(product_total_money), 0) AS DECIMAL(18,2)),
       CAST(coalesce(sum(pro_money_payment), 0) AS DECIMAL(18,2)),
       CAST(coalesce(sum(product_qty), 0) AS DECIMAL(18,2))
FROM f GROUP BY rsm_id, asm_id, salerep_id, store_id
UNION ALL
SELECT 'asm', rsm_id, asm_id, NULL, NULL,
       CAST(coalesce(sum(product_total_money), 0) AS DECIMAL(18,2)),
       CAST(coalesce(sum(pro_money_payment), 0) AS DECIMAL(18,2)),
       CAST(coalesce(sum(product_qty), 0) AS DECIMAL(18,2))
FROM f WHERE asm_id IS NOT NULL GROUP BY rsm_id, asm_id
UNION ALL
SELECT 'rsm', rsm_id, NULL, NULL, NULL,
       CAST(coalesce(sum(product_total_money), 0) AS DECIMAL(18,2)),
       CAST(coalesce(sum(pro_money_payment), 0) AS DECIMAL(18,2)),
       CAST(coalesce(sum(product_qty), 0) AS DECIMAL(18,2))
FROM f WHERE rsm_id IS NOT NULL GROUP BY rsm_id
UNION ALL
SELECT 'total', NULL, NULL, NULL, NULL, revenue, revenue_ck, qty FROM m"""

STORE_HEADER_TOTALS = "WITH " + KEPT_FORMS_CTE + """
SELECT staff_id, store_id, count(DISTINCT sales_code) AS n_orders,
       CAST(coalesce(sum(sum_money), 0) AS DECIMAL(18,2)) AS sum_money,
       CAST(coalesce(sum(total_money_payment), 0) AS DECIMAL(18,2)) AS total_money_payment
FROM kept GROUP BY staff_id, store_id"""

STORES_WITHOUT_SALES = "WITH " + FACTS_CTE + """,
st AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id
      ORDER BY update_hour DESC NULLS LAST, salerep_id ASC NULLS LAST) AS rn
    FROM outlets WHERE store_id IS NOT NULL) WHERE rn = 1)
SELECT store_id, store_lb, salerep_id, city_id, store_type_id FROM st
WHERE marked_as_deleted = 0 AND store_status IN ('ON', 'ON1/2') AND NOT starts_with(store_id, 'TEST')
  AND store_id NOT IN (SELECT store_id FROM facts WHERE store_id IS NOT NULL)"""

SELL_THROUGH = "WITH " + FACTS_CTE + """,
s AS (
  SELECT staff_id, store_id, product_id, date_trunc('month', work_date)::DATE AS month,
         CAST(coalesce(sum(product_qty), 0) AS DECIMAL(18,2)) AS sold
  FROM facts WHERE staff_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY ALL),
c AS (
  SELECT staff_id, store_id, product_id, date_trunc('month', work_date)::DATE AS month,
         CAST(coalesce(sum(qty), 0) AS DECIMAL(18,2)) AS counted
  FROM (SELECT DISTINCT * FROM store_audits WHERE form = 'stock') GROUP BY ALL)
SELECT s.staff_id, s.store_id, s.product_id, s.month, s.sold,
       CAST(coalesce(c.counted, 0) AS DECIMAL(18,2)) AS counted,
       CAST(s.sold - coalesce(c.counted, 0) AS DECIMAL(18,2)) AS diff
FROM s LEFT JOIN c USING (staff_id, store_id, product_id, month)"""

ORDER_PAYMENT_TOTALS = "WITH " + KEPT_FORMS_CTE + """
SELECT staff_id, CAST(year(starttime) AS INTEGER) AS year, CAST(month(starttime) AS INTEGER) AS month,
       CAST(coalesce(sum(total_money_payment), 0) AS DECIMAL(18,2)) AS total_payment
FROM kept WHERE starttime IS NOT NULL GROUP BY ALL"""

SALES_CALENDAR = "WITH " + KEPT_FORMS_CTE + """
SELECT sales_code, work_date, CAST(year(work_date) AS INTEGER) AS year,
       CAST(month(work_date) AS INTEGER) AS month, CAST(day(work_date) AS INTEGER) AS day,
       strftime(work_date, '%a') AS weekday,
       CAST(floor((dayofyear(work_date) - 1) / 7) + 1 AS INTEGER) AS week_of_year,
       """ + WEEK_OF_MONTH.format(d="work_date") + """ AS week_of_month
FROM kept"""

REP_WEEKLY_REVENUE = "WITH " + FACTS_CTE + """
SELECT staff_id, date_trunc('month', work_date)::DATE AS month,
       """ + WEEK_OF_MONTH.format(d="work_date") + """ AS week,
       CAST(coalesce(sum(product_total_money), 0) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT sales_code) AS n_orders, count(DISTINCT store_id) AS n_stores
FROM facts WHERE staff_id IS NOT NULL GROUP BY ALL"""

CATEGORY_REVENUE_SHARE = "WITH " + FACTS_CTE + """,
a AS (SELECT date_trunc('month', work_date)::DATE AS month, categ_id,
             CAST(coalesce(sum(product_total_money), 0) AS DECIMAL(18,2)) AS revenue
      FROM facts GROUP BY ALL)
SELECT month, categ_id, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE round_even(revenue::DOUBLE * 100 / (sum(revenue) OVER (PARTITION BY month))::DOUBLE, 2) END AS pct
FROM a"""

BUYER_MIX_DAILY_CTE = KEPT_FORMS_CTE + """,
types AS (
  SELECT store_id, store_type_id FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id
      ORDER BY update_hour DESC NULLS LAST, store_type_id ASC NULLS LAST) AS rn
    FROM outlets WHERE store_id IS NOT NULL) WHERE rn = 1),
daily AS (
  SELECT k.work_date, k.staff_id, t.store_type_id, count(DISTINCT k.store_id) AS n_stores
  FROM kept k LEFT JOIN types t ON k.store_id = t.store_id
  WHERE k.staff_id IS NOT NULL AND k.store_id IS NOT NULL GROUP BY ALL)"""

BUYER_MIX_DAILY = "WITH " + BUYER_MIX_DAILY_CTE + """
SELECT work_date, staff_id, store_type_id, n_stores,
       round_even(n_stores * 100.0 / sum(n_stores) OVER (PARTITION BY work_date, staff_id), 2)::DOUBLE AS pct
FROM daily"""

BUYER_MIX_MONTHLY = "WITH " + BUYER_MIX_DAILY_CTE + """,
m AS (SELECT date_trunc('month', work_date)::DATE AS month, staff_id, store_type_id,
             CAST(sum(n_stores) AS BIGINT) AS store_days FROM daily GROUP BY ALL)
SELECT month, staff_id, store_type_id, store_days,
       round_even(store_days * 100.0 / sum(store_days) OVER (PARTITION BY month, staff_id), 2)::DOUBLE AS pct
FROM m"""

STORE_RECENCY = "WITH " + KEPT_FORMS_CTE + """,
ref AS (SELECT max(work_date) AS as_of FROM order_forms)
SELECT store_id, max(work_date) AS last_purchase,
       CAST(datediff('day', max(work_date), any_value(ref.as_of)) AS INTEGER) AS days_since,
       count(DISTINCT sales_code) AS n_orders
FROM kept, ref
WHERE store_id IS NOT NULL AND coalesce(total_money_payment <> 0, true) AND work_date <= ref.as_of
GROUP BY store_id"""

PRODUCT_MONTH_TREND = "WITH " + FACTS_CTE + """,
a AS (SELECT product_id, date_trunc('month', work_date)::DATE AS month,
             CAST(coalesce(sum(product_total_money), 0) AS DECIMAL(18,2)) AS revenue,
             CAST(coalesce(sum(product_qty), 0) AS DECIMAL(18,2)) AS qty
      FROM facts WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT a.product_id, a.month, a.revenue, a.qty, p.revenue AS revenue_prev_month,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE round_even((a.revenue - p.revenue)::DOUBLE * 100 / p.revenue::DOUBLE, 2) END AS pct_vs_prev_month,
       y.revenue AS revenue_last_year,
       CASE WHEN y.revenue IS NULL OR y.revenue = 0 THEN NULL
            ELSE round_even((a.revenue - y.revenue)::DOUBLE * 100 / y.revenue::DOUBLE, 2) END AS pct_vs_last_year
FROM a LEFT JOIN a p ON p.product_id = a.product_id AND p.month + INTERVAL 1 MONTH = a.month
LEFT JOIN a y ON y.product_id = a.product_id AND y.month + INTERVAL 12 MONTH = a.month"""

DIRECTOR_SALES_TOTALS = "WITH " + FACTS_CTE + """,
sd AS (SELECT staff_id, min(supsd_id) AS sd_id FROM staff_roster WHERE staff_id IS NOT NULL GROUP BY ALL),
f AS (SELECT facts.*, sd.sd_id FROM facts LEFT JOIN sd ON sd.staff_id = facts.salerep_id)
SELECT sd_id, grouping(sd_id) = 1 AS is_total, count(DISTINCT salerep_id) AS n_reps, count(DISTINCT store_id) AS n_stores,
       CAST(coalesce(sum(product_total_money), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(pro_money_payment), 0) AS DECIMAL(18,2)) AS revenue_ck,
       CAST(coalesce(sum(product_qty), 0) AS DECIMAL(18,2)) AS qty
FROM f GROUP BY GROUPING SETS ((sd_id), ()) HAVING sd_id IS NOT NULL OR grouping(sd_id) = 1"""
