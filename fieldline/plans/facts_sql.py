"""Reference SQL (DuckDB dialect) for the order-fact building blocks.

Each constant is a complete query over the tables registered as views under
their own names. Tests run them next to the Spark plans and compare results, so
the two formulations check each other. The shared CTEs are composed from the
pieces below.
"""

# undeleted, production forms; exact repeats once; latest version per order code
KEPT_FORMS_CTE = """
forms_live AS (
  SELECT DISTINCT * FROM order_forms
  WHERE marked_as_deleted = 0 AND starts_with(username, 'fs')
),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_code
      ORDER BY submission_date DESC NULLS LAST, instance_id DESC) AS rn
    FROM forms_live) WHERE rn = 1
)"""

STORE_DIM_CTE = """
remap AS (
  SELECT store_id, min(merged_into) AS merged_into FROM outlets
  WHERE store_id IS NOT NULL AND merged_into IS NOT NULL GROUP BY store_id
),
latest_rep AS (
  SELECT store_id, city_id, salerep_id FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id
      ORDER BY update_hour DESC NULLS LAST, salerep_id ASC NULLS LAST) AS rn
    FROM outlets WHERE store_id IS NOT NULL) WHERE rn = 1
)"""

FACTS_CTE = KEPT_FORMS_CTE + "," + STORE_DIM_CTE + """,
kept_mapped AS (
  SELECT k.*, coalesce(r.merged_into, k.store_id) AS final_store_id FROM kept k
  LEFT JOIN remap r ON k.store_id = r.store_id
),
staff_u AS (
  SELECT staff_id, any_value(supasm_id) AS supasm_id, any_value(suprsm_id) AS suprsm_id
  FROM staff_roster WHERE staff_id IS NOT NULL GROUP BY staff_id
),
lines AS (
  SELECT DISTINCT instance_id, line_no, product_id, product_qty, product_total_money, pro_money_payment
  FROM order_lines
),
facts AS (
  SELECT k.sales_code, k.instance_id, l.line_no, k.channel, k.staff_id, k.final_store_id AS store_id,
         k.work_date, k.starttime, l.product_id, p.categ_id, l.product_qty, l.product_total_money,
         l.pro_money_payment, s.city_id, s.salerep_id, st.supasm_id AS asm_id, st.suprsm_id AS rsm_id
  FROM lines l
  JOIN kept_mapped k ON l.instance_id = k.instance_id
  LEFT JOIN products p ON l.product_id = p.product_id
  LEFT JOIN latest_rep s ON k.final_store_id = s.store_id
  LEFT JOIN staff_u st ON k.staff_id = st.staff_id
)"""

LOAD_ORDER_FACTS = "WITH " + FACTS_CTE + "\nSELECT * FROM facts"

LATEST_ORDER_VERSIONS = """
WITH f AS (SELECT DISTINCT * FROM order_forms WHERE marked_as_deleted = 0),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY sales_code ORDER BY submission_date DESC NULLS LAST, instance_id DESC) AS rl,
    row_number() OVER (PARTITION BY sales_code ORDER BY submission_date ASC NULLS FIRST, instance_id ASC) AS rf,
    count(DISTINCT instance_id) OVER (PARTITION BY sales_code) AS versions
  FROM f)
SELECT l.sales_code, l.instance_id, l.submission_date, l.versions,
       l.sum_money IS DISTINCT FROM e.sum_money AS edited
FROM ranked l JOIN ranked e ON l.sales_code = e.sales_code AND e.rf = 1
WHERE l.rl = 1"""

REMAP_STORE_IDS = """
WITH remap AS (
  SELECT store_id, min(merged_into) AS merged_into FROM outlets
  WHERE store_id IS NOT NULL AND merged_into IS NOT NULL GROUP BY store_id)
SELECT f.instance_id, f.sales_code, f.store_id, coalesce(r.merged_into, f.store_id) AS new_store_id,
       coalesce(coalesce(r.merged_into, f.store_id) <> f.store_id, false) AS remapped
FROM order_forms f LEFT JOIN remap r ON f.store_id = r.store_id"""

EXCLUDE_TEST_ROWS = """
SELECT instance_id, username, staff_id, store_id, sales_code, work_date FROM order_forms
WHERE marked_as_deleted = 0 AND starts_with(username, 'fs')
  AND NOT coalesce(starts_with(store_id, 'TEST'), false)"""

SELECTED_ORDER_FACTS = "WITH " + FACTS_CTE + """,
attrs AS (
  SELECT store_id, region_id, store_type_id FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id
      ORDER BY update_hour DESC NULLS LAST, store_type_id ASC NULLS LAST) AS rn
    FROM outlets WHERE store_id IS NOT NULL) WHERE rn = 1)
SELECT f.instance_id, f.line_no, f.sales_code, f.staff_id, f.store_id, f.work_date, f.product_id,
       f.categ_id, f.city_id, a.region_id, a.store_type_id, f.product_total_money
FROM facts f LEFT JOIN attrs a ON f.store_id = a.store_id"""
