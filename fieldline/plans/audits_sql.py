"""Reference SQL (DuckDB dialect) for the store audit reports; see ``facts_sql``."""

REGION_CTE = """
reg AS (
  SELECT store_id, region_id FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id
      ORDER BY update_hour DESC NULLS LAST, region_id ASC NULLS LAST) AS rn
    FROM outlets WHERE store_id IS NOT NULL) WHERE rn = 1)"""

POSM_LOG = """
SELECT instance_id,
       CASE form WHEN 'posm_track' THEN 'tracking' WHEN 'posm_check' THEN 'monitoring' ELSE 'handover' END AS source,
       staff_id, store_id, work_date, strftime(starttime, '%H:%M:%S') AS clock, posm_id, posm_lb, qty,
       CASE evaluate WHEN '1' THEN 'Tốt' WHEN '2' THEN 'Đạt' WHEN '3' THEN 'Không đạt' ELSE evaluate END AS verdict,
       CASE WHEN image1 IS NULL OR trim(image1) = '' OR image1 = 'NA' THEN ''
            ELSE replace(image1, '[formfile]', '/media/') END AS image_url,
       note
FROM (SELECT DISTINCT * FROM store_audits WHERE form IN ('posm_track', 'posm_check', 'posm_handover'))"""

POSM_VERDICT_SUMMARY = """
SELECT store_id, date_trunc('month', work_date)::DATE AS month, count(*) AS n_items,
       count(*) FILTER (WHERE evaluate = '1') AS n_1, count(*) FILTER (WHERE evaluate = '2') AS n_2,
       count(*) FILTER (WHERE evaluate = '3') AS n_3,
       count(*) FILTER (WHERE evaluate IS NULL OR evaluate NOT IN ('1', '2', '3')) AS n_other
FROM (SELECT DISTINCT * FROM store_audits WHERE form = 'posm_check') GROUP BY ALL"""

STOCK_LEVELS_LATEST = """
WITH f AS (
  SELECT store_id, product_id, instance_id, max(starttime) AS counted_at, CAST(sum(qty) AS BIGINT) AS qty
  FROM (SELECT DISTINCT * FROM store_audits WHERE form = 'stock' AND store_id IS NOT NULL
          AND product_id IS NOT NULL AND starttime IS NOT NULL)
  GROUP BY ALL)
SELECT store_id, product_id, counted_at, instance_id, qty FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY counted_at DESC, instance_id DESC) AS rn
  FROM f) WHERE rn = 1"""

COMPETITOR_PRICES = """
SELECT trim(competitor_brand) AS competitor_brand, date_trunc('month', work_date)::DATE AS month,
       min(competitor_price) AS min_price, avg(competitor_price::DOUBLE) AS mean_price,
       max(competitor_price) AS max_price, count(DISTINCT store_id) AS n_stores, count(*) AS n_obs
FROM (SELECT DISTINCT * FROM store_audits WHERE form = 'competitor'
        AND competitor_brand IS NOT NULL AND competitor_price IS NOT NULL)
GROUP BY ALL"""

QUIZ_ANSWER_DISTRIBUTION = "WITH " + REGION_CTE + """,
q AS (SELECT DISTINCT * FROM store_audits WHERE form = 'quiz' AND quiz_answers IS NOT NULL),
a AS (SELECT reg.region_id, unnest(generate_series(1, len(q.quiz_answers))) AS question, q.quiz_answers
      FROM q LEFT JOIN reg ON q.store_id = reg.store_id)
SELECT region_id, CAST(question AS INTEGER) AS question, quiz_answers[question] AS answer, count(*) AS n
FROM a GROUP BY ALL"""

AUDIT_ACTIVITY_BY_REGION = "WITH " + REGION_CTE + """
SELECT reg.region_id, a.form, date_trunc('month', a.work_date)::DATE AS month,
       count(DISTINCT a.instance_id) AS n_forms, count(DISTINCT a.store_id) AS n_stores,
       count(DISTINCT a.staff_id) AS n_staff
FROM (SELECT DISTINCT * FROM store_audits) a LEFT JOIN reg ON a.store_id = reg.store_id
GROUP BY ALL"""

_AUDIT_COLUMNS = ["instance_id", "username", "staff_id", "store_id", "work_date", "starttime", "submission_date",
                  "product_id", "qty", "posm_id", "posm_lb", "evaluate", "image1", "note", "competitor_brand",
                  "competitor_price", "quiz_answers"]

FORM_COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT form, '{c}' AS column, count(*) AS rows, count({c}) AS filled, count({c}) = 0 AS empty "
    f"FROM store_audits GROUP BY form" for c in _AUDIT_COLUMNS)

STORE_SURVEY_ROWS = """
WITH stores AS (
  SELECT store_id, store_lb, store_add, region_id FROM outlets WHERE store_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY update_hour DESC NULLS LAST, store_lb NULLS LAST, store_add NULLS LAST, region_id NULLS LAST) = 1),
regions AS (SELECT region_id, min(region_lb) AS region_lb FROM staff_roster GROUP BY ALL)
SELECT instance_id, form, a.staff_id, staff_lb, s.region_id, r.region_lb, a.store_id, store_lb, store_add, work_date, starttime, a.product_id,
       product_lb, posm_id, posm_lb, qty, CASE evaluate WHEN '1' THEN 'Tốt' WHEN '2' THEN 'Đạt' WHEN '3' THEN 'Không đạt' ELSE evaluate END AS verdict,
       CASE WHEN trim(image1) != '' THEN image1 END AS image1, competitor_brand, competitor_price, quiz_answers[1] AS q1, quiz_answers[2] AS q2,
       quiz_answers[3] AS q3, quiz_answers[4] AS q4, quiz_answers[5] AS q5, quiz_answers[6] AS q6, quiz_answers[7] AS q7,
       CASE WHEN regexp_matches(note, '[^\\s]') THEN note END AS note
FROM (SELECT DISTINCT * FROM store_audits) a LEFT JOIN stores s ON a.store_id = s.store_id LEFT JOIN regions r ON s.region_id = r.region_id
LEFT JOIN staff_roster f ON a.staff_id = f.staff_id LEFT JOIN products p ON a.product_id = p.product_id"""
