"""Reference SQL (DuckDB dialect) for the target reports; see ``facts_sql``."""

from .facts_sql import FACTS_CTE, KEPT_FORMS_CTE
from .sales_sql import WEEK_OF_MONTH


def _amount(col: str, typ: str = "DECIMAL(18,2)") -> str:
    s = f"trim(regexp_replace({col}, '[,\\-]', '', 'g'))"
    return f"CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS {typ}) END"


PERIOD = ("CASE WHEN regexp_full_match(trim(period), '(0?[1-9]|1[0-2])/[0-9]{4}') THEN "
          "make_date(CAST(split_part(trim(period), '/', 2) AS INTEGER), "
          "CAST(split_part(trim(period), '/', 1) AS INTEGER), 1) END")

CLEAN_CTE = """
clean AS (
  SELECT username, staff_id, """ + PERIOD + """ AS month, categ_id,
         """ + _amount("target_revenue") + """ AS target_revenue,
         """ + _amount("target_coverage", "BIGINT") + """ AS target_coverage,
         """ + _amount("target_new", "BIGINT") + """ AS target_new,
         """ + ",\n         ".join(f"{_amount(f'target_revenue_w{w}')} AS w{w}" for w in range(1, 6)) + """,
         submission_date
  FROM rep_targets)"""

LATEST_CTE = CLEAN_CTE + """,
latest AS (
  SELECT * EXCLUDE (top) FROM (
    SELECT *, max(submission_date) OVER (PARTITION BY staff_id, month, categ_id) AS top FROM clean)
  WHERE submission_date IS NOT DISTINCT FROM top),
monthly AS (
  SELECT staff_id, month, categ_id, CAST(sum(target_revenue) AS DECIMAL(18,2)) AS target_revenue,
         CAST(sum(target_coverage) AS BIGINT) AS target_coverage, CAST(sum(target_new) AS BIGINT) AS target_new
  FROM latest GROUP BY ALL),
weekly AS (
  SELECT staff_id, month, categ_id, week, CAST(sum(amount) AS DECIMAL(18,2)) AS target FROM (
    SELECT staff_id, month, categ_id, 1 AS week, w1 AS amount FROM latest
    UNION ALL SELECT staff_id, month, categ_id, 2, w2 FROM latest
    UNION ALL SELECT staff_id, month, categ_id, 3, w3 FROM latest
    UNION ALL SELECT staff_id, month, categ_id, 4, w4 FROM latest
    UNION ALL SELECT staff_id, month, categ_id, 5, w5 FROM latest) GROUP BY ALL)"""

TARGET_SHEET_CLEAN = "WITH " + CLEAN_CTE + "\nSELECT * FROM clean"

LATEST_TARGET_VERSIONS = "WITH " + LATEST_CTE + """
SELECT staff_id, month, categ_id, submission_date, target_revenue, target_coverage, target_new FROM latest"""

WEEKLY_TARGETS_LONG = "WITH " + LATEST_CTE + "\nSELECT * FROM weekly"

TVA_MONTHLY_CTE = FACTS_CTE + "," + LATEST_CTE + """,
act AS (
  SELECT staff_id, date_trunc('month', work_date)::DATE AS month, categ_id,
         coalesce(sum(product_total_money), 0) AS revenue, count(DISTINCT store_id) AS coverage
  FROM facts WHERE staff_id IS NOT NULL GROUP BY ALL),
tva AS (
  SELECT coalesce(m.staff_id, a.staff_id) AS staff_id, coalesce(m.month, a.month) AS month,
         coalesce(m.categ_id, a.categ_id) AS categ_id, m.target_revenue,
         CAST(coalesce(a.revenue, 0) AS DECIMAL(18,2)) AS revenue, m.target_coverage,
         CAST(coalesce(a.coverage, 0) AS BIGINT) AS coverage
  FROM monthly m FULL OUTER JOIN act a ON m.staff_id IS NOT DISTINCT FROM a.staff_id
    AND m.month IS NOT DISTINCT FROM a.month AND m.categ_id IS NOT DISTINCT FROM a.categ_id)"""


def _att(num: str, den: str) -> str:
    return f"CASE WHEN {den} IS NULL OR {den} = 0 THEN NULL ELSE round_even({num}::DOUBLE * 100 / {den}::DOUBLE, 2) END"


TARGET_VS_ACTUAL_MONTHLY = "WITH " + TVA_MONTHLY_CTE + """
SELECT *, """ + _att("revenue", "target_revenue") + " AS att_revenue, " + _att("coverage", "target_coverage") + \
    " AS att_coverage FROM tva"

TARGET_VS_ACTUAL_WEEKLY = "WITH " + FACTS_CTE + "," + LATEST_CTE + """,
act AS (
  SELECT staff_id, date_trunc('month', work_date)::DATE AS month, categ_id,
         """ + WEEK_OF_MONTH.format(d="work_date") + """ AS week,
         coalesce(sum(product_total_money), 0) AS revenue
  FROM facts WHERE staff_id IS NOT NULL GROUP BY ALL),
j AS (
  SELECT coalesce(w.staff_id, a.staff_id) AS staff_id, coalesce(w.month, a.month) AS month,
         coalesce(w.categ_id, a.categ_id) AS categ_id, coalesce(w.week, a.week) AS week, w.target,
         CAST(coalesce(a.revenue, 0) AS DECIMAL(18,2)) AS revenue
  FROM weekly w FULL OUTER JOIN act a ON w.staff_id IS NOT DISTINCT FROM a.staff_id
    AND w.month IS NOT DISTINCT FROM a.month AND w.categ_id IS NOT DISTINCT FROM a.categ_id AND w.week = a.week)
SELECT *, """ + _att("revenue", "target") + " AS attainment FROM j"

TARGET_ATTAINMENT = "WITH " + FACTS_CTE + "," + LATEST_CTE + """,
tg AS (SELECT staff_id, month, CAST(sum(target_revenue) AS DECIMAL(18,2)) AS target_revenue,
              CAST(sum(target_coverage) AS BIGINT) AS target_coverage, CAST(sum(target_new) AS BIGINT) AS target_new
       FROM monthly GROUP BY ALL),
s AS (SELECT staff_id, date_trunc('month', work_date)::DATE AS month,
             coalesce(sum(product_total_money), 0) AS revenue, count(DISTINCT store_id) AS coverage
      FROM facts WHERE staff_id IS NOT NULL GROUP BY ALL),
n AS (SELECT staff_id, date_trunc('month', work_date)::DATE AS month,
             count(*) FILTER (WHERE coalesce(list_has_any(string_split(new_store, ' '), ['2', '3', '4']), false)) AS new_stores
      FROM kept WHERE staff_id IS NOT NULL GROUP BY ALL),
keys AS (SELECT staff_id, month FROM tg UNION SELECT staff_id, month FROM s UNION SELECT staff_id, month FROM n),
j AS (
  SELECT k.staff_id, k.month, tg.target_revenue, CAST(coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS revenue,
         tg.target_coverage, CAST(coalesce(s.coverage, 0) AS BIGINT) AS coverage, tg.target_new,
         CAST(coalesce(n.new_stores, 0) AS BIGINT) AS new_stores
  FROM keys k
  LEFT JOIN tg ON tg.staff_id IS NOT DISTINCT FROM k.staff_id AND tg.month IS NOT DISTINCT FROM k.month
  LEFT JOIN s ON s.staff_id IS NOT DISTINCT FROM k.staff_id AND s.month IS NOT DISTINCT FROM k.month
  LEFT JOIN n ON n.staff_id IS NOT DISTINCT FROM k.staff_id AND n.month IS NOT DISTINCT FROM k.month)
SELECT staff_id, month, target_revenue, revenue, """ + _att("revenue", "target_revenue") + """ AS att_revenue,
       target_coverage, coverage, """ + _att("coverage", "target_coverage") + """ AS att_coverage,
       target_new, new_stores, """ + _att("new_stores", "target_new") + """ AS att_new
FROM j"""

COVERAGE_BY_CATEGORY = "WITH " + FACTS_CTE + """,
f AS (SELECT *, date_trunc('month', work_date)::DATE AS month FROM facts WHERE staff_id IS NOT NULL)
SELECT staff_id, month, """ + ",\n       ".join(
    f"count(DISTINCT store_id) FILTER (WHERE categ_id = 'C{i}' AND product_qty > 0) AS c{i}_stores, "
    f"count(DISTINCT sales_code) FILTER (WHERE categ_id = 'C{i}' AND product_qty > 0) AS c{i}_orders"
    for i in range(1, 6)) + """,
       count(DISTINCT store_id) FILTER (WHERE product_qty > 0) AS all_stores
FROM f GROUP BY ALL"""

NEW_STORE_OPENINGS = "WITH " + KEPT_FORMS_CTE + """
SELECT staff_id, date_trunc('month', work_date)::DATE AS month, """ + ", ".join(
    f"count(*) FILTER (WHERE list_contains(string_split(new_store, ' '), '{k}')) AS new_{k}" for k in range(1, 5)) + """
FROM kept WHERE staff_id IS NOT NULL GROUP BY ALL"""

TARGET_SUBTOTALS = "WITH " + TVA_MONTHLY_CTE + """,
rep AS (SELECT t.staff_id, t.month, sum(target_revenue) AS target_revenue, sum(revenue) AS revenue,
               any_value(st.supasm_id) AS asm_id, any_value(st.suprsm_id) AS rsm_id
        FROM tva t LEFT JOIN staff_u st ON t.staff_id = st.staff_id GROUP BY t.staff_id, t.month),
lv AS (
  SELECT month, 'rep' AS level, rsm_id, asm_id, staff_id, sum(target_revenue) AS target_revenue, sum(revenue) AS revenue
  FROM rep GROUP BY month, rsm_id, asm_id, staff_id
  UNION ALL SELECT month, 'asm', rsm_id, asm_id, NULL, sum(target_revenue), sum(revenue)
  FROM rep WHERE asm_id IS NOT NULL GROUP BY month, rsm_id, asm_id
  UNION ALL SELECT month, 'rsm', rsm_id, NULL, NULL, sum(target_revenue), sum(revenue)
  FROM rep WHERE rsm_id IS NOT NULL GROUP BY month, rsm_id
  UNION ALL SELECT month, 'total', NULL, NULL, NULL, sum(target_revenue), sum(revenue) FROM rep GROUP BY month)
SELECT month, level, rsm_id, asm_id, staff_id, CAST(target_revenue AS DECIMAL(18,2)) AS target_revenue,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, """ + _att("revenue", "target_revenue") + """ AS attainment
FROM lv"""
