"""Reference SQL (DuckDB dialect) for the phone survey."""

from .calls_sql import PHONE, START

_CTE = """
samples AS (
  SELECT *, left(sampling_id, 41) AS respondent_id FROM respondent_forms WHERE form = 'sample'
  QUALIFY row_number() OVER (PARTITION BY left(sampling_id, 41) ORDER BY submission_date DESC NULLS LAST, instance_id DESC) = 1),
surveyed AS (SELECT DISTINCT left(sampling_id, 41) AS respondent_id FROM respondent_forms WHERE form = 'survey'),
phones AS (
  SELECT """ + PHONE + """ AS phone, count(*) AS attempts, count_if(call_status = 'ANSWERED') AS answered, max(""" + START + """) AS last_call
  FROM (SELECT DISTINCT * FROM call_log) GROUP BY 1)"""

RESPONDENT_CALLBACKS = "WITH " + _CTE + """
SELECT s.respondent_id, CASE response WHEN '1' THEN 'Accepted' WHEN '3' THEN 'Contact again' ELSE response END AS status,
       respondent_lb, respondent_phone, appoint_date, coalesce(attempts, 0) AS attempts, coalesce(answered, 0) AS answered, last_call
FROM samples s ANTI JOIN surveyed v ON s.respondent_id = v.respondent_id LEFT JOIN phones p ON s.respondent_phone = p.phone
WHERE response IS DISTINCT FROM '2'"""

SURVEY_FIELDWORK = "WITH " + _CTE + """
SELECT username, submission_date::DATE AS day, count(*) AS sampled, count_if(coalesce(response, '') = '1') AS accepted,
       count_if(coalesce(response, '') = '2') AS declined, count_if(coalesce(response, '') = '3') AS contact_again, count_if(coalesce(attempts, 0) > 0) AS called, count_if(coalesce(answered, 0) > 0) AS reached,
       count_if(v.respondent_id IS NOT NULL) AS surveyed,
       count_if(v.respondent_id IS NOT NULL AND coalesce(answered, 0) = 0) AS unverified
FROM samples s LEFT JOIN surveyed v ON s.respondent_id = v.respondent_id LEFT JOIN phones p ON s.respondent_phone = p.phone GROUP BY ALL"""
