"""Reference SQL (DuckDB dialect) for the rep KPI reports; see ``facts_sql``."""

from .facts_sql import FACTS_CTE

REP_MONTHLY_KPIS_CTE = FACTS_CTE + """,
s AS (SELECT staff_id, year(starttime) AS year, month(starttime) AS month,
             coalesce(sum(product_total_money), 0) AS total_money,
             count(DISTINCT sales_code) AS n_orders, count(DISTINCT store_id) AS n_buyers
      FROM facts WHERE staff_id IS NOT NULL AND starttime IS NOT NULL GROUP BY ALL),
p AS (SELECT staff_id, year(starttime) AS year, month(starttime) AS month,
             coalesce(sum(total_money_payment), 0) AS total_payment
      FROM kept WHERE staff_id IS NOT NULL AND starttime IS NOT NULL GROUP BY ALL),
r AS (SELECT staff_id, year(starttime) AS year, month(starttime) AS month,
             coalesce(sum(money_total), 0) AS total_return
      FROM return_forms WHERE marked_as_deleted = 0 AND starts_with(username, 'fs')
        AND staff_id IS NOT NULL AND starttime IS NOT NULL GROUP BY ALL),
w AS (SELECT staff_id, year(starttime) AS year, month(starttime) AS month,
             count(DISTINCT work_date) AS n_work
      FROM visit_checkins WHERE marked_as_deleted = 0 AND starts_with(username, 'fs')
        AND staff_id IS NOT NULL AND starttime IS NOT NULL GROUP BY ALL),
keys AS (SELECT staff_id, year, month FROM s UNION SELECT staff_id, year, month FROM p
         UNION SELECT staff_id, year, month FROM r UNION SELECT staff_id, year, month FROM w),
base AS (
  SELECT k.staff_id, CAST(k.year AS INTEGER) AS year, CAST(k.month AS INTEGER) AS month,
         CAST(coalesce(s.total_money, 0) AS DECIMAL(18,2)) AS total_money,
         CAST(coalesce(p.total_payment, 0) AS DECIMAL(18,2)) AS total_payment,
         CAST(coalesce(r.total_return, 0) AS DECIMAL(18,2)) AS total_return,
         CAST(coalesce(s.n_orders, 0) AS BIGINT) AS n_orders,
         CAST(coalesce(s.n_buyers, 0) AS BIGINT) AS n_buyers,
         CAST(coalesce(w.n_work, 0) AS BIGINT) AS n_work
  FROM keys k
  LEFT JOIN s USING (staff_id, year, month) LEFT JOIN p USING (staff_id, year, month)
  LEFT JOIN r USING (staff_id, year, month) LEFT JOIN w USING (staff_id, year, month)),
kpi AS (
  SELECT staff_id, year, month, total_money, total_payment, total_return,
         CAST(total_money - total_return AS DECIMAL(18,2)) AS revenue,
         CAST(total_payment - total_return AS DECIMAL(18,2)) AS payment,
         CAST((total_money - total_return) - (total_payment - total_return) AS DECIMAL(18,2)) AS discount,
         n_orders, n_buyers, n_work
  FROM base),
kpis AS (
  SELECT *,
    CASE WHEN sum(revenue) OVER (PARTITION BY year, month) = 0 THEN NULL
         ELSE round_even(revenue::DOUBLE * 100 / (sum(revenue) OVER (PARTITION BY year, month))::DOUBLE, 2) END AS pct_revenue,
    CASE WHEN n_work = 0 THEN NULL ELSE round_even(revenue::DOUBLE / n_work, 2) END AS revenue_avg
  FROM kpi)"""

REP_MONTHLY_KPIS = "WITH " + REP_MONTHLY_KPIS_CTE + "\nSELECT * FROM kpis"

KPI_BY_MANAGER = "WITH " + REP_MONTHLY_KPIS_CTE + """
SELECT st.supasm_id AS manager_id, year, month, count(*) AS n_reps,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(payment) AS DECIMAL(18,2)) AS payment,
       CAST(sum(discount) AS DECIMAL(18,2)) AS discount, CAST(sum(n_orders) AS BIGINT) AS n_orders,
       CAST(sum(n_buyers) AS BIGINT) AS n_buyers, avg(n_work)::DOUBLE AS avg_work
FROM kpis JOIN staff_u st USING (staff_id)
WHERE st.supasm_id IS NOT NULL GROUP BY ALL"""

KPI_TREND_MATRIX = "WITH " + REP_MONTHLY_KPIS_CTE + "\nSELECT staff_id, " + ", ".join(
    f"CAST(sum(CASE WHEN year = {y} AND month = {m} THEN revenue END) AS DECIMAL(18,2)) AS m{y}_{m:02d}"
    for y in (2018, 2019) for m in range(1, 13)) + "\nFROM kpis GROUP BY staff_id"

KPI_SCORECARD = "WITH " + REP_MONTHLY_KPIS_CTE + """,
assigned AS (SELECT DISTINCT salerep_id AS staff_id, store_id FROM outlets
             WHERE salerep_id IS NOT NULL AND store_id IS NOT NULL),
st AS (SELECT staff_id, count(*) AS n_stores FROM assigned GROUP BY staff_id),
sm AS (SELECT staff_id, sum(revenue) AS revenue, sum(payment) AS payment,
              sum(n_orders) AS n_orders, sum(n_work) AS n_work FROM kpis GROUP BY staff_id),
reps AS (
  SELECT st.staff_id, false AS is_total, CAST(n_stores AS BIGINT) AS n_stores,
         CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue,
         CAST(coalesce(payment, 0) AS DECIMAL(18,2)) AS payment,
         CAST(coalesce(n_orders, 0) AS BIGINT) AS n_orders, CAST(coalesce(n_work, 0) AS BIGINT) AS n_work
  FROM st LEFT JOIN sm USING (staff_id)),
allrows AS (
  SELECT * FROM reps
  UNION ALL
  SELECT NULL, true, (SELECT count(DISTINCT store_id) FROM assigned),
         CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)), CAST(coalesce(sum(payment), 0) AS DECIMAL(18,2)),
         CAST(coalesce(sum(n_orders), 0) AS BIGINT), CAST(coalesce(sum(n_work), 0) AS BIGINT) FROM reps)
SELECT *, CASE WHEN n_work = 0 THEN NULL ELSE round_even(n_orders::DOUBLE / n_work, 2) END AS orders_per_day
FROM allrows"""

SCOPED_KPIS = "WITH " + REP_MONTHLY_KPIS_CTE + """,
viewer AS (SELECT min(username) AS username FROM staff_roster
           WHERE user_role = 'ASM' AND starts_with(username, 'fs')),
me AS (SELECT s.* FROM staff_roster s JOIN viewer v ON s.username = v.username),
vis AS (
  SELECT s.staff_id FROM staff_roster s JOIN me ON s.staff_id = me.staff_id
    WHERE me.user_role IN ('SR', 'ASM', 'RSM', 'SD')
  UNION SELECT s.staff_id FROM staff_roster s JOIN me ON s.supasm_id = me.staff_id WHERE me.user_role = 'ASM'
  UNION SELECT s.staff_id FROM staff_roster s JOIN me ON s.suprsm_id = me.staff_id WHERE me.user_role = 'RSM'
  UNION SELECT s.staff_id FROM staff_roster s JOIN me ON s.supsd_id = me.staff_id WHERE me.user_role = 'SD'
  UNION SELECT s.staff_id FROM staff_roster s JOIN me ON s.npp_id = me.npp_id WHERE me.user_role = 'NPP')
SELECT staff_id, year, month, revenue, payment, n_orders, pct_revenue FROM kpis
WHERE staff_id IN (SELECT staff_id FROM vis) OR EXISTS (SELECT 1 FROM me WHERE user_role = 'ADMIN')"""

SHORT_WORKING_MONTHS = """
SELECT staff_id, CAST(year(starttime) AS INTEGER) AS year, CAST(month(starttime) AS INTEGER) AS month,
       count(DISTINCT work_date) AS n_work
FROM visit_checkins
WHERE marked_as_deleted = 0 AND starts_with(username, 'fs') AND staff_id IS NOT NULL AND starttime IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT work_date) < 10"""

RETURN_TOTALS = """
SELECT staff_id, date_trunc('month', work_date)::DATE AS month, product_id,
       CAST(coalesce(sum(money_total), 0) AS DECIMAL(18,2)) AS money_total,
       CAST(coalesce(sum(product_qty), 0) AS DECIMAL(18,2)) AS product_qty,
       count(DISTINCT instance_id) AS n_forms
FROM (SELECT DISTINCT * FROM return_forms WHERE marked_as_deleted = 0 AND starts_with(username, 'fs'))
GROUP BY ALL"""

LATE_SUBMISSIONS = """
WITH rows AS (
  SELECT 'order_forms' AS source, staff_id, work_date, submission_date FROM (SELECT DISTINCT * FROM order_forms)
  UNION ALL SELECT 'visit_checkins', staff_id, work_date, submission_date FROM (SELECT DISTINCT * FROM visit_checkins)
  UNION ALL SELECT 'return_forms', staff_id, work_date, submission_date FROM (SELECT DISTINCT * FROM return_forms)),
d AS (SELECT *, datediff('day', work_date, CAST(submission_date AS DATE)) AS delay FROM rows
      WHERE staff_id IS NOT NULL AND submission_date IS NOT NULL)
SELECT source, staff_id, date_trunc('month', work_date)::DATE AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE delay > 2) AS n_late, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY ALL"""

ORPHAN_REFERENCES = "\nUNION ALL\n".join(
    f"""SELECT '{t}.{c}' AS source, {c} AS value, count(*) AS n_rows FROM {t}
WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {m} FROM {mt} WHERE {m} IS NOT NULL) GROUP BY {c}"""
    for t, c, mt, m in [
        ("order_forms", "store_id", "outlets", "store_id"), ("visit_checkins", "store_id", "outlets", "store_id"),
        ("return_forms", "store_id", "outlets", "store_id"), ("order_forms", "staff_id", "staff_roster", "staff_id"),
        ("visit_checkins", "staff_id", "staff_roster", "staff_id"),
        ("return_forms", "staff_id", "staff_roster", "staff_id"),
        ("order_lines", "product_id", "products", "product_id"),
        ("return_forms", "product_id", "products", "product_id")])

FILTER_CHOICES = """
SELECT DISTINCT kind, id, label FROM (
  SELECT 'staff' AS kind, staff_id AS id, trim(staff_lb) AS label FROM staff_roster
  UNION ALL SELECT 'product', product_id, trim(product_lb) FROM products
  UNION ALL SELECT 'city', city_id, trim(city_lb) FROM outlets
  UNION ALL SELECT 'region', region_id, trim(region_lb) FROM staff_roster)
WHERE id IS NOT NULL AND trim(id) <> '' AND label IS NOT NULL AND label <> ''"""

LIVE_STAFF = """
SELECT staff_id, username, user_role, region_id, supasm_id, suprsm_id, supsd_id, npp_id FROM staff_roster
WHERE marked_as_deleted = 0 AND starts_with(username, 'fs')
  AND coalesce(lower(trim(staff_status)) <> 'inactive', true)"""

RETURN_REASONS = """
WITH g AS (
  SELECT date_trunc('month', work_date)::DATE AS month, trim(reason) AS reason,
         CAST(coalesce(sum(money_total), 0) AS DECIMAL(18,2)) AS money_total,
         CAST(coalesce(sum(product_qty), 0) AS DECIMAL(18,2)) AS product_qty,
         count(DISTINCT instance_id) AS n_forms, count(DISTINCT store_id) AS n_stores
  FROM (SELECT DISTINCT * FROM return_forms WHERE marked_as_deleted = 0 AND starts_with(username, 'fs'))
  GROUP BY ALL)
SELECT *, CASE WHEN sum(money_total) OVER (PARTITION BY month) = 0 THEN NULL
               ELSE round_even(money_total::DOUBLE * 100 / (sum(money_total) OVER (PARTITION BY month))::DOUBLE, 2)
          END AS pct_value
FROM g"""


def _share(a: str, b: str) -> str:
    return f"CASE WHEN {b} <> 0 THEN round_even(CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE), 2) END"


REP_KPI_SHARES = f"""
WITH k AS ({REP_MONTHLY_KPIS}),
t AS (SELECT *, sum(payment) OVER m AS all_payment, sum(n_orders) OVER m AS all_orders, sum(n_buyers) OVER m AS all_buyers
      FROM k WINDOW m AS (PARTITION BY year, month))
SELECT staff_id, year, month, {_share('payment * 100', 'all_payment')} AS pct_payment, {_share('n_orders * 100', 'all_orders')} AS pct_orders,
       {_share('n_buyers * 100', 'all_buyers')} AS pct_buyers, {_share('n_orders', 'n_work')} AS orders_avg, {_share('n_buyers', 'n_work')} AS buyers_avg
FROM t"""
