"""Reference SQL (DuckDB dialect) for plans and assigned targets; see ``facts_sql``."""

from .facts_sql import FACTS_CTE
from .sales_sql import WEEK_OF_MONTH
from .targets_sql import PERIOD

PLAN_CTE = """
plan_lines AS (
  SELECT p.* REPLACE (coalesce(r.merged_into, p.store_id) AS store_id) FROM (
    SELECT *, max(submission_date) OVER (PARTITION BY staff_id, date_trunc('week', work_date)) AS top
    FROM (SELECT DISTINCT * FROM week_plan WHERE starts_with(username, 'fs'))) p
  LEFT JOIN remap r ON p.store_id = r.store_id
  WHERE submission_date IS NOT DISTINCT FROM top)"""

WEEK_PLAN_FOLLOW_UP = "WITH " + FACTS_CTE + "," + PLAN_CTE + """,
visits AS (
  SELECT DISTINCT v.staff_id, coalesce(r.merged_into, v.store_id) AS store_id, v.work_date
  FROM visit_checkins v LEFT JOIN remap r ON v.store_id = r.store_id
  WHERE marked_as_deleted = 0 AND starts_with(username, 'fs') AND v.staff_id IS NOT NULL AND v.store_id IS NOT NULL),
planned AS (
  SELECT staff_id, work_date, store_id, CAST(coalesce(sum(target_qty), 0) AS DECIMAL(18,2)) AS planned_qty,
         CAST(coalesce(sum(target_money), 0) AS DECIMAL(18,2)) AS planned_money
  FROM plan_lines WHERE store_id IS NOT NULL GROUP BY ALL),
sold AS (
  SELECT staff_id, work_date, store_id, coalesce(sum(product_qty), 0) AS sold_qty, coalesce(sum(product_total_money), 0) AS revenue
  FROM facts GROUP BY ALL),
events AS (SELECT staff_id, work_date, store_id FROM visits UNION SELECT staff_id, work_date, store_id FROM sold)
SELECT p.*, CAST(coalesce(s.sold_qty, 0) AS DECIMAL(18,2)) AS sold_qty, CAST(coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS revenue,
  CASE WHEN s.staff_id IS NOT NULL THEN 'ordered'
       WHEN EXISTS (SELECT 1 FROM visits v WHERE v.staff_id = p.staff_id AND v.store_id = p.store_id AND v.work_date = p.work_date) THEN 'visited'
       WHEN EXISTS (SELECT 1 FROM events e WHERE e.staff_id = p.staff_id AND e.store_id = p.store_id
                    AND date_trunc('week', e.work_date) = date_trunc('week', p.work_date)) THEN 'other day'
       ELSE 'missed' END AS status
FROM planned p LEFT JOIN sold s ON p.staff_id = s.staff_id AND p.work_date = s.work_date AND p.store_id = s.store_id"""


def _weekly(source: str, name: str, money: str, qty: str) -> str:
    return f"""SELECT staff_id, date_trunc('month', work_date)::DATE AS month, {WEEK_OF_MONTH.format(d='work_date')} AS week,
         coalesce(sum({money}), 0) AS {name}_money, coalesce(sum({qty}), 0) AS {name}_qty, count(DISTINCT store_id) AS {name}_stores
  FROM {source} WHERE staff_id IS NOT NULL GROUP BY ALL"""


def _attained(actual: str, plan: str) -> str:
    return f"CASE WHEN coalesce({plan}, 0) = 0 THEN NULL ELSE round_even(coalesce({actual}, 0)::DOUBLE * 100 / {plan}::DOUBLE, 2) END"


PLAN_VS_ACTUAL = "WITH " + FACTS_CTE + "," + PLAN_CTE + f""",
p AS ({_weekly("plan_lines", "plan", "target_money", "target_qty")}),
a AS ({_weekly("facts", "actual", "product_total_money", "product_qty")})
SELECT staff_id, month, week, coalesce(plan_money, 0) AS plan_money, coalesce(actual_money, 0) AS actual_money,
       {_attained("actual_money", "plan_money")} AS att_money, coalesce(plan_qty, 0) AS plan_qty, coalesce(actual_qty, 0) AS actual_qty,
       {_attained("actual_qty", "plan_qty")} AS att_qty, coalesce(plan_stores, 0) AS plan_stores, coalesce(actual_stores, 0) AS actual_stores
FROM p FULL JOIN a USING (staff_id, month, week)"""

ASSIGNED_TARGETS = "WITH " + FACTS_CTE + """,
lines_of AS (
  SELECT *, max(submission_date) OVER (PARTITION BY staff_id, month) AS top
  FROM (SELECT *, """ + PERIOD + """ AS month FROM (SELECT DISTINCT * FROM target_lines)) WHERE month IS NOT NULL),
targets AS (
  SELECT staff_id, month, product_id, sum(target_qty) AS target_qty FROM lines_of
  WHERE submission_date IS NOT DISTINCT FROM top GROUP BY ALL),
sold AS (
  SELECT staff_id, date_trunc('month', work_date)::DATE AS month, product_id, sum(product_total_money) AS revenue FROM facts GROUP BY ALL),
valued AS (
  SELECT t.staff_id, t.month, t.product_id, CAST(t.target_qty AS DECIMAL(18,2)) AS target_qty,
         CAST(t.target_qty AS DECIMAL(18,2)) * p.product_price AS target_money, coalesce(s.revenue, 0) AS revenue
  FROM targets t LEFT JOIN products p USING (product_id)
  LEFT JOIN sold s ON t.staff_id = s.staff_id AND t.month = s.month AND t.product_id = s.product_id)
SELECT *, CASE WHEN target_money != 0 THEN round_even(revenue::DOUBLE * 100 / target_money::DOUBLE, 2) END AS attainment FROM valued"""
