"""Reference SQL (DuckDB dialect) for the visit reports; see ``facts_sql``."""

from .facts_sql import FACTS_CTE, KEPT_FORMS_CTE

SCHEDULE_CTE = """
sched AS (
  SELECT DISTINCT salerep_id, store_id, day FROM (
    SELECT salerep_id, store_id, unnest(string_split(visitday_id, ' ')) AS day FROM outlets
    WHERE visitday_id IS NOT NULL AND salerep_id IS NOT NULL) WHERE day <> '')"""

LIVE_VISITS_CTE = """
visits AS (SELECT DISTINCT * FROM visit_checkins WHERE marked_as_deleted = 0 AND starts_with(username, 'fs'))"""

VISIT_COMPLIANCE = "WITH " + SCHEDULE_CTE + """,
v AS (SELECT DISTINCT * FROM visit_checkins
      WHERE marked_as_deleted = 0 AND staff_id IS NOT NULL AND starttime IS NOT NULL),
f AS (SELECT v.*, EXISTS (SELECT 1 FROM sched s WHERE s.salerep_id = v.staff_id AND s.store_id = v.store_id
                          AND s.day = strftime(CAST(v.starttime AS DATE), '%a')) AS planned FROM v)
SELECT staff_id, CAST(year(starttime) AS INTEGER) AS year, CAST(month(starttime) AS INTEGER) AS month,
       count(*) FILTER (WHERE planned) AS visit_plan, count(*) FILTER (WHERE NOT planned) AS visit_out
FROM f GROUP BY ALL"""

SCHEDULE_SIZE = "WITH " + SCHEDULE_CTE + """
SELECT salerep_id, day, count(*) AS planned FROM sched GROUP BY ALL
UNION ALL
SELECT salerep_id, 'Week', count(*) FROM sched GROUP BY salerep_id"""

VISIT_CONVERSION = "WITH " + KEPT_FORMS_CTE + "," + LIVE_VISITS_CTE + """,
vis AS (SELECT staff_id, work_date, count(DISTINCT store_id) AS visited FROM visits
        WHERE staff_id IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL),
buy AS (SELECT staff_id, work_date, count(DISTINCT store_id) AS buying FROM kept
        WHERE staff_id IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL)
SELECT staff_id, work_date, visited, coalesce(buying, 0) AS buying, visited - coalesce(buying, 0) AS not_bought
FROM vis LEFT JOIN buy USING (staff_id, work_date)
WHERE visited - coalesce(buying, 0) > 0"""

VISIT_PURCHASE_FLAGS = "WITH " + KEPT_FORMS_CTE + "," + LIVE_VISITS_CTE + """
SELECT staff_id, store_id, work_date, count(*) AS n_visits,
       EXISTS (SELECT 1 FROM kept k WHERE k.staff_id = v.staff_id AND k.store_id = v.store_id
               AND k.work_date = v.work_date) AS bought
FROM visits v WHERE staff_id IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL"""

EVENTS_CTE = KEPT_FORMS_CTE + "," + LIVE_VISITS_CTE + """,
ev AS (
  SELECT store_id, staff_id, work_date, bool_or(buy) AS purchase FROM (
    SELECT store_id, staff_id, work_date, false AS buy FROM visits
    UNION ALL
    SELECT store_id, staff_id, work_date, coalesce(total_money_payment <> 0, true) FROM kept)
  WHERE store_id IS NOT NULL GROUP BY ALL)"""

NO_PURCHASE_VISITS = "WITH " + EVENTS_CTE + """
SELECT store_id, staff_id, work_date,
       (SELECT max(p.work_date) FROM ev p WHERE p.store_id = e.store_id AND p.purchase
          AND p.work_date <= e.work_date) AS last_purchase
FROM ev e WHERE NOT purchase"""

NO_PURCHASE_BY_SKU = "WITH " + EVENTS_CTE + "," + FACTS_CTE.replace(KEPT_FORMS_CTE + ",", "", 1) + """,
keys AS (SELECT DISTINCT store_id, staff_id, work_date FROM (
           SELECT store_id, staff_id, work_date FROM visits
           UNION ALL SELECT store_id, staff_id, work_date FROM facts) WHERE store_id IS NOT NULL),
skus AS (SELECT DISTINCT product_id FROM facts WHERE product_id IS NOT NULL),
q AS (SELECT store_id, staff_id, work_date, product_id, sum(product_qty) AS qty FROM facts
      WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
SELECT k.store_id, k.staff_id, k.work_date, s.product_id,
       (SELECT max(p.work_date) FROM ev p WHERE p.store_id = k.store_id AND p.purchase
          AND p.work_date <= k.work_date) AS last_purchase
FROM keys k CROSS JOIN skus s
LEFT JOIN q ON q.store_id = k.store_id AND q.staff_id IS NOT DISTINCT FROM k.staff_id
  AND q.work_date IS NOT DISTINCT FROM k.work_date AND q.product_id = s.product_id
WHERE coalesce(q.qty, 0) = 0"""

ROUTE_LEGS = """
WITH stops AS (
  SELECT DISTINCT salerep_id, day, store_id, gps_lat, gps_lon FROM (
    SELECT salerep_id, unnest(string_split(visitday_id, ' ')) AS day, store_id, gps_lat, gps_lon FROM outlets
    WHERE marked_as_deleted = 0 AND salerep_id IS NOT NULL AND visitday_id IS NOT NULL
      AND gps_lat IS NOT NULL AND gps_lon IS NOT NULL AND gps_lat <> 0 AND gps_lon <> 0) WHERE day <> ''),
l AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS seq, lead(store_id) OVER w AS next_store_id,
         lead(gps_lat) OVER w AS next_lat, lead(gps_lon) OVER w AS next_lon
  FROM stops WINDOW w AS (PARTITION BY salerep_id, day ORDER BY gps_lat, store_id, gps_lon))
SELECT salerep_id, day, seq, store_id, gps_lat, gps_lon, next_store_id, next_lat, next_lon,
       2 * 6371.0 * asin(sqrt(pow(sin(radians(next_lat - gps_lat) / 2), 2)
         + cos(radians(gps_lat)) * cos(radians(next_lat)) * pow(sin(radians(next_lon - gps_lon) / 2), 2))) AS km
FROM l"""

STORE_VISIT_GAPS = "WITH " + SCHEDULE_CTE + "," + LIVE_VISITS_CTE + """,
d AS (SELECT DISTINCT store_id, staff_id, work_date FROM visits WHERE staff_id IS NOT NULL AND store_id IS NOT NULL),
g AS (SELECT *, datediff('day', lag(work_date) OVER (PARTITION BY store_id, staff_id ORDER BY work_date), work_date) AS gap FROM d),
per AS (SELECT store_id, staff_id, count(*) AS n_visit_days, avg(gap) AS avg_gap_days,
               CAST(max(gap) AS INTEGER) AS max_gap_days FROM g GROUP BY ALL),
p AS (SELECT store_id, salerep_id, count(*) AS planned_days FROM sched
      WHERE day IN ('Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun') GROUP BY ALL)
SELECT per.store_id, per.staff_id, n_visit_days, avg_gap_days, max_gap_days,
       CAST(coalesce(planned_days, 0) AS BIGINT) AS planned_days,
       CASE WHEN planned_days > 0 THEN 7.0 / planned_days END AS planned_gap_days
FROM per LEFT JOIN p ON per.store_id = p.store_id AND per.staff_id = p.salerep_id"""

VISIT_ROUTE_KM = "WITH " + LIVE_VISITS_CTE + """,
v AS (SELECT staff_id, work_date, starttime, instance_id, gps_lat, gps_lon FROM visits
      WHERE staff_id IS NOT NULL AND gps_lat IS NOT NULL AND gps_lon IS NOT NULL AND gps_lat <> 0 AND gps_lon <> 0),
l AS (SELECT *, lag(gps_lat) OVER w AS plat, lag(gps_lon) OVER w AS plon FROM v
      WINDOW w AS (PARTITION BY staff_id, work_date ORDER BY starttime, instance_id))
SELECT staff_id, work_date, count(*) AS n_checkins,
       coalesce(sum(2 * 6371.0 * asin(sqrt(pow(sin(radians(gps_lat - plat) / 2), 2)
         + cos(radians(plat)) * cos(radians(gps_lat)) * pow(sin(radians(gps_lon - plon) / 2), 2)))), 0.0) AS km
FROM l GROUP BY ALL"""

VISIT_GPS_DISTANCE = "WITH " + LIVE_VISITS_CTE + """,
pos AS (
  SELECT store_id, gps_lat AS slat, gps_lon AS slon FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY update_hour DESC NULLS LAST, gps_lat ASC NULLS LAST,
                                 gps_lon ASC NULLS LAST) AS rn
    FROM outlets WHERE store_id IS NOT NULL AND gps_lat IS NOT NULL AND gps_lon IS NOT NULL
      AND gps_lat <> 0 AND gps_lon <> 0) WHERE rn = 1),
d AS (
  SELECT v.instance_id, v.staff_id, v.store_id, v.work_date,
         2 * 6371.0 * asin(sqrt(pow(sin(radians(p.slat - v.gps_lat) / 2), 2)
           + cos(radians(v.gps_lat)) * cos(radians(p.slat)) * pow(sin(radians(p.slon - v.gps_lon) / 2), 2))) AS km
  FROM visits v JOIN pos p ON v.store_id = p.store_id
  WHERE v.gps_lat IS NOT NULL AND v.gps_lon IS NOT NULL AND v.gps_lat <> 0 AND v.gps_lon <> 0)
SELECT *, km > 1.0 AS far FROM d"""

_STOPS = """
stops AS (
  SELECT DISTINCT salerep_id, unnest(string_split(trim(visitday_id), ' ')) AS day, store_id, gps_lat, gps_lon FROM outlets
  WHERE marked_as_deleted = 0 AND salerep_id IS NOT NULL AND visitday_id IS NOT NULL AND gps_lat != 0 AND gps_lon != 0),
planned_legs AS (
  SELECT *, lead(gps_lat) OVER w AS to_lat, lead(gps_lon) OVER w AS to_lon FROM stops WHERE day != ''
  WINDOW w AS (PARTITION BY salerep_id, day ORDER BY gps_lat, store_id NULLS FIRST, gps_lon))"""


def _km(a: str, b: str, c: str, d: str) -> str:
    return (f"2 * 6371.0 * asin(sqrt(pow(sin(radians({c} - {a}) / 2), 2) "
            f"+ cos(radians({a})) * cos(radians({c})) * pow(sin(radians({d} - {b}) / 2), 2)))")


REP_VISIT_ROUTE_VS_PLAN = "WITH " + _STOPS + f""",
routes AS (
  SELECT salerep_id, day, count(*) AS n, coalesce(sum({_km("gps_lat", "gps_lon", "to_lat", "to_lon")}), 0) AS km FROM planned_legs GROUP BY ALL),
v AS (SELECT DISTINCT * FROM visit_checkins WHERE marked_as_deleted = 0 AND starts_with(username, 'fs') AND staff_id IS NOT NULL),
dates AS (SELECT unnest(generate_series((SELECT min(work_date) FROM v), (SELECT max(work_date) FROM v), INTERVAL 1 DAY))::DATE AS d),
planned AS (SELECT salerep_id AS staff_id, d AS work_date, n, km FROM routes JOIN dates ON strftime(d, '%a') = day),
located AS (
  SELECT *, lag(gps_lat) OVER w AS from_lat, lag(gps_lon) OVER w AS from_lon FROM v WHERE gps_lat != 0 AND gps_lon != 0
  WINDOW w AS (PARTITION BY staff_id, work_date ORDER BY starttime, instance_id)),
way AS (SELECT staff_id, work_date, count(*) AS located, sum({_km("from_lat", "from_lon", "gps_lat", "gps_lon")}) AS km FROM located GROUP BY ALL),
made AS (SELECT staff_id, work_date, count(*) AS visits FROM v GROUP BY ALL)
SELECT staff_id, work_date, coalesce(p.n, 0) AS planned_stops, coalesce(p.km, 0) AS planned_km, coalesce(visits, 0) AS visits,
       coalesce(located, 0) AS located, coalesce(w.km, 0) AS actual_km, coalesce(w.km, 0) - coalesce(p.km, 0) AS diff_km
FROM planned p FULL JOIN made USING (staff_id, work_date) LEFT JOIN way w USING (staff_id, work_date)"""

TEAM_COVERAGE = "WITH " + FACTS_CTE + """,
stores AS (
  SELECT o.store_id, o.salerep_id AS rep, s.supasm_id AS asm, s.suprsm_id AS rsm, s.supsd_id AS sd FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY update_hour DESC NULLS LAST, salerep_id NULLS LAST) AS rn
    FROM outlets WHERE store_id IS NOT NULL) o LEFT JOIN staff_roster s ON o.salerep_id = s.staff_id
  WHERE rn = 1 AND o.marked_as_deleted = 0 AND store_status IN ('ON', 'ON1/2') AND NOT starts_with(o.store_id, 'TEST')),
teams AS (
  SELECT store_id, 'rep' AS level, rep AS staff_id FROM stores WHERE rep IS NOT NULL
  UNION ALL SELECT store_id, 'asm', asm FROM stores WHERE asm IS NOT NULL
  UNION ALL SELECT store_id, 'rsm', rsm FROM stores WHERE rsm IS NOT NULL
  UNION ALL SELECT store_id, 'sd', sd FROM stores WHERE sd IS NOT NULL
  UNION ALL SELECT store_id, 'total', NULL FROM stores),
events AS (
  SELECT store_id, work_date, sales_code FROM facts
  UNION ALL
  SELECT coalesce(r.merged_into, v.store_id), work_date, NULL FROM visit_checkins v LEFT JOIN remap r ON v.store_id = r.store_id
  WHERE marked_as_deleted = 0 AND starts_with(username, 'fs') AND v.staff_id IS NOT NULL AND v.store_id IS NOT NULL),
dated AS (
  SELECT 'month' AS grain, date_trunc('month', work_date)::DATE AS period, * FROM events
  UNION ALL SELECT 'quarter', date_trunc('quarter', work_date)::DATE, * FROM events
  UNION ALL SELECT 'year', date_trunc('year', work_date)::DATE, * FROM events),
sizes AS (SELECT level, staff_id, count(*) AS n_stores FROM teams GROUP BY ALL),
done AS (
  SELECT grain, period, level, staff_id, count(DISTINCT CASE WHEN sales_code IS NULL THEN store_id END) AS visited,
         count(DISTINCT CASE WHEN sales_code IS NOT NULL THEN store_id END) AS buying, count(DISTINCT sales_code) AS n_orders
  FROM dated JOIN teams USING (store_id) GROUP BY ALL)
SELECT p.grain, p.period, s.level, s.staff_id, n_stores, coalesce(visited, 0) AS visited, coalesce(buying, 0) AS buying,
       coalesce(n_orders, 0) AS n_orders, round_even(coalesce(buying, 0) * 100.0::DOUBLE / n_stores, 2) AS coverage
FROM (SELECT DISTINCT grain, period FROM dated) p CROSS JOIN sizes s
LEFT JOIN done d ON p.grain = d.grain AND p.period = d.period AND s.level = d.level AND s.staff_id IS NOT DISTINCT FROM d.staff_id"""
