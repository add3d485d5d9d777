"""Reference SQL (DuckDB dialect) for the call-centre jobs; see ``facts_sql``."""

HAS_BRACKET = "(contains(out_ipacc, '<') OR contains(out_ipacc, '>'))"
IP_ACC = f"CASE WHEN out_ipacc IS NULL THEN NULL WHEN {HAS_BRACKET} THEN regexp_extract(out_ipacc, '<([^>]*)>', 1) ELSE '' END"
IP_DISPLAY = f"CASE WHEN {HAS_BRACKET} THEN rtrim(regexp_extract(out_ipacc, '\"([^\"]*)\"', 1)) ELSE out_ipacc END"
PHONE = ("CASE WHEN receiver_telno IS NULL OR trim(receiver_telno) = '' THEN NULL ELSE '0' || "
         "CASE WHEN starts_with(receiver_telno, '45') THEN substr(receiver_telno, 3) ELSE receiver_telno END END")
START = "try_strptime(starttime, '%Y-%m-%d %H:%M:%S')"


def seconds(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]+:[0-9]{{2}}:[0-9]{{2}}') THEN "
            f"CAST(split_part({col}, ':', 1) AS BIGINT) * 3600 + CAST(split_part({col}, ':', 2) AS BIGINT) * 60 "
            f"+ CAST(split_part({col}, ':', 3) AS BIGINT) END")


def hms(col: str) -> str:
    return f"CASE WHEN {col} >= 0 THEN printf('%02d:%02d:%02d', {col} // 3600, ({col} % 3600) // 60, {col} % 60) END"


APPEND_CALL_LOG = f"""
SELECT row_number() OVER (ORDER BY batch_id, row_no) AS keyid, batch_id, row_no,
       strftime({START}, '%d/%m/%Y %H:%M') AS starttime, {IP_ACC} AS ip_acc, {IP_DISPLAY} AS ip_display,
       out_telno, receiver_telno, call_status, '0' || call_duration AS call_duration,
       '0' || actual_duration AS actual_duration
FROM call_log"""

CALL_SUMMARY = f"""
WITH c AS (
  SELECT {PHONE} AS phone, {IP_ACC} AS ip_acc, {IP_DISPLAY} AS ip_display, {START} AS st,
         {seconds('actual_duration')} AS talk
  FROM (SELECT DISTINCT * FROM call_log WHERE call_status = 'ANSWERED')),
a AS (
  SELECT phone, ip_acc, min(st) AS first, CAST(coalesce(sum(talk), 0) AS BIGINT) AS talk,
         (array_agg(ip_display ORDER BY st NULLS LAST, ip_display))[1] AS ip_display
  FROM c WHERE phone IS NOT NULL GROUP BY phone, ip_acc)
SELECT phone, min(first) AS first_call,
       string_agg(coalesce(ip_display, '') || ': ' || {hms('talk')}, ', ' ORDER BY first NULLS LAST, ip_acc) AS talk_by_agent,
       CAST(sum(talk) AS BIGINT) AS total_seconds
FROM a GROUP BY phone"""

CALL_DURATION_SECONDS = f"""
SELECT batch_id, row_no, {seconds('call_duration')} AS call_seconds, {seconds('actual_duration')} AS talk_seconds,
       {hms(seconds('actual_duration'))} AS talk_hms
FROM call_log"""

CALLER_PARTS = f"""
SELECT out_ipacc, {IP_DISPLAY} AS ip_display, {IP_ACC} AS ip_acc, count(*) AS n_calls
FROM call_log WHERE out_ipacc IS NOT NULL GROUP BY out_ipacc"""

AGENT_DAILY_CALLS = f"""
SELECT {IP_ACC} AS ip_acc, CAST({START} AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE call_status = 'ANSWERED') AS answered,
       (count(*) FILTER (WHERE call_status = 'ANSWERED'))::DOUBLE / count(*) AS answer_rate,
       CAST(coalesce(sum({seconds('actual_duration')}) FILTER (WHERE call_status = 'ANSWERED'), 0) AS BIGINT) AS talk_seconds
FROM (SELECT DISTINCT * FROM call_log) WHERE {START} IS NOT NULL GROUP BY ALL"""

PHONE_CONTACT_ATTEMPTS = f"""
SELECT phone, count(*) AS attempts, count(*) FILTER (WHERE call_status = 'ANSWERED') AS answered,
       min(st) FILTER (WHERE call_status = 'ANSWERED') AS first_answered, count(DISTINCT out_ipacc) AS agents
FROM (SELECT *, {PHONE} AS phone, {START} AS st FROM (SELECT DISTINCT * FROM call_log))
WHERE phone IS NOT NULL GROUP BY phone"""

CALL_EXPORT_DUPLICATES = """
SELECT batch_id, row_no, count(*) AS copies FROM call_log GROUP BY ALL HAVING count(*) >= 2"""
