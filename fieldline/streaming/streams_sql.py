"""Reference SQL (DuckDB dialect) for the incremental jobs: the batch results they must equal."""

from ..plans.calls_sql import AGENT_DAILY_CALLS, IP_ACC, IP_DISPLAY, START
from ..plans.facts_sql import FACTS_CTE, KEPT_FORMS_CTE

# keyid is compared separately (distinct, positive, increasing with row_no per batch)
STREAM_CALL_LOG_INGEST_ROWS = f"""
SELECT batch_id, row_no, strftime({START}, '%d/%m/%Y %H:%M') AS starttime, {IP_ACC} AS ip_acc,
       {IP_DISPLAY} AS ip_display, receiver_telno, call_status, '0' || actual_duration AS actual_duration
FROM call_log"""

STREAM_AGENT_TALK_TIME = AGENT_DAILY_CALLS

STREAM_DAILY_SALES = "WITH " + KEPT_FORMS_CTE + """
SELECT staff_id, work_date, count(*) AS n_orders,
       CAST(coalesce(sum(sum_money), 0) AS DECIMAL(18,2)) AS sum_money,
       CAST(coalesce(sum(total_money_payment), 0) AS DECIMAL(18,2)) AS total_money_payment
FROM kept WHERE staff_id IS NOT NULL GROUP BY ALL"""

STREAM_VISIT_COUNTS = """
SELECT staff_id, work_date, count(*) AS n_visits, count(DISTINCT store_id) AS n_stores, min(starttime) AS first_visit
FROM (SELECT DISTINCT * FROM visit_checkins WHERE marked_as_deleted = 0 AND staff_id IS NOT NULL)
GROUP BY ALL"""

UPSERT_ORDER_FACTS = "WITH " + FACTS_CTE + """
SELECT sales_code, instance_id, line_no, staff_id, store_id, work_date, product_id, product_qty,
       product_total_money, pro_money_payment FROM facts"""
