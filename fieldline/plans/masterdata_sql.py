"""Reference SQL (DuckDB dialect) for the store master-data jobs; see ``facts_sql``."""

UPLOAD_CELLS = ["store_id", "legacy_store_id", "store_lb", "store_hnumber", "store_street", "store_ward_lb",
                "store_district_lb", "city_id", "region_id", "store_type_id", "store_owner_name", "store_owner_dob",
                "store_phone", "store_status", "username", "visitday_id_mon", "visitday_id_tue", "visitday_id_wed",
                "visitday_id_thu", "visitday_id_fri", "visitday_id_sat"]
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def squish(x: str) -> str:
    return f"trim(regexp_replace({x}, '\\s+', ' ', 'g'))"


def cell(x: str) -> str:
    return f"upper(nullif({squish(x)}, ''))"


def phone(x: str) -> str:
    d = f"regexp_replace(regexp_replace({x}, '\\(.*\\)', '', 'g'), '[^0-9]', '', 'g')"
    return f"CASE WHEN {d} = '' THEN NULL WHEN starts_with({d}, '0') THEN {d} ELSE '0' || {d} END"


LATEST_BY = """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY update_hour DESC NULLS LAST, {tie} ASC NULLS LAST) AS rn
    FROM outlets WHERE store_id IS NOT NULL) WHERE rn = 1"""

CLEAN_UPLOAD_CTE = """
cu AS (SELECT upload_id, row_no, uploaded_at, """ + ", ".join(f"{cell(c)} AS {c}" for c in UPLOAD_CELLS) + """
       FROM outlet_uploads)"""

PREPARED_CTE = CLEAN_UPLOAD_CTE + """,
reps AS (SELECT upper(username) AS u, min(staff_id) AS salerep_id FROM staff_roster
         WHERE username IS NOT NULL AND staff_id IS NOT NULL GROUP BY 1),
shaped AS (
  SELECT upload_id, row_no, uploaded_at, store_id, store_lb,
         concat_ws(' - ', 'SN: ' || coalesce(store_hnumber, ''), store_street, store_ward_lb, store_district_lb) AS store_add,
         city_id, region_id, coalesce(store_type_id, '.') AS store_type_id,
         coalesce(store_owner_name, '.') AS store_owner_name, """ + phone("store_phone") + """ AS store_phone,
         CASE WHEN store_status IS NULL OR store_status = 'ON1/2' THEN 'ON' ELSE store_status END AS store_status,
         nullif(concat_ws(' ', """ + ", ".join(
    f"CASE WHEN visitday_id_{d.lower()} IS NOT NULL THEN '{d}' END" for d in WEEKDAYS) + """), '') AS visitday_id,
         username, reps.salerep_id
  FROM cu LEFT JOIN reps ON cu.username = reps.u
  WHERE store_lb IS NOT NULL AND city_id IS NOT NULL AND username IS NOT NULL),
prepared AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_lb, store_add, store_type_id, store_owner_name, store_phone, visitday_id
                                 ORDER BY uploaded_at NULLS LAST, upload_id NULLS LAST, row_no NULLS LAST) AS rn
    FROM shaped) WHERE rn = 1)"""

PREPARE_OUTLET_UPLOAD = "WITH " + PREPARED_CTE + "\nSELECT * FROM prepared"

_RULES = [
    ("not_null", "store_lb", "store_lb IS NULL", "NULL"),
    ("not_null", "city_id", "city_id IS NULL", "NULL"),
    ("not_null", "username", "username IS NULL", "NULL"),
    ("duplicate_id", "store_id", "store_id IS NOT NULL AND count(*) OVER (PARTITION BY upload_id, store_id) > 1", "store_id"),
    ("unknown_store", "store_id", "store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM outlets WHERE store_id IS NOT NULL)", "store_id"),
    ("unknown_city", "city_id", "city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM outlets WHERE city_id IS NOT NULL)", "city_id"),
    ("unknown_user", "username", "username IS NOT NULL AND username NOT IN (SELECT upper(username) FROM staff_roster WHERE username IS NOT NULL)", "username"),
    ("bad_type", "store_type_id", "store_type_id IS NOT NULL AND store_type_id NOT IN ('A', 'B', 'C')", "store_type_id"),
    ("bad_pair", "region_id", "city_id = 'TDX' AND NOT coalesce(region_id IN ('T1', 'T2', 'T3', 'T4'), false)", "region_id"),
]

UPLOAD_VIOLATIONS = "WITH " + CLEAN_UPLOAD_CTE + """,
flags AS (SELECT *, """ + ", ".join(f"({cond}) AS f{i}" for i, (_, _, cond, _) in enumerate(_RULES)) + """ FROM cu)
""" + "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, upload_id, row_no, '{col}' AS column, CAST({val} AS VARCHAR) AS value FROM flags WHERE f{i}"
    for i, (rule, col, _, val) in enumerate(_RULES))

ALLOCATED_CTE = PREPARED_CTE + """,
newrows AS (
  SELECT *, CASE WHEN city_id = 'TDX' AND region_id IN ('T1', 'T2', 'T3', 'T4') THEN 'TDX' || substr(region_id, 2, 1)
                 ELSE city_id || '0' END AS prefix
  FROM prepared WHERE store_id IS NULL),
used AS (
  SELECT p.prefix, max(TRY_CAST(substr(o.store_id, length(p.prefix) + 1) AS DECIMAL(38,0))) AS m
  FROM (SELECT DISTINCT prefix FROM newrows) p
  JOIN (SELECT DISTINCT store_id FROM outlets WHERE store_id IS NOT NULL) o
    ON starts_with(o.store_id, p.prefix) AND regexp_full_match(substr(o.store_id, length(p.prefix) + 1), '[0-9]+')
  GROUP BY p.prefix),
allocated AS (
  SELECT n.* EXCLUDE (store_id), printf('%s%07d', n.prefix, CAST(coalesce(u.m, 0) + row_number() OVER (
           PARTITION BY n.prefix ORDER BY uploaded_at NULLS LAST, upload_id NULLS LAST, row_no NULLS LAST) AS BIGINT)) AS store_id
  FROM newrows n LEFT JOIN used u ON n.prefix = u.prefix)"""

ALLOCATE_STORE_IDS = "WITH " + ALLOCATED_CTE + "\nSELECT upload_id, row_no, city_id, prefix, store_id FROM allocated"

MERGE_OUTLET_MASTER = "WITH " + ALLOCATED_CTE + """,
with_ids AS (SELECT * FROM prepared WHERE store_id IS NOT NULL
             UNION ALL BY NAME SELECT * EXCLUDE (prefix) FROM allocated),
up AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY uploaded_at DESC NULLS LAST, row_no DESC NULLS LAST) AS rn
         FROM with_ids) WHERE rn = 1),
master AS (""" + LATEST_BY.format(tie="salerep_id") + """),
stamp AS (SELECT max(uploaded_at) AS t FROM outlet_uploads),
m AS (SELECT master.*, coalesce(city_id IN (SELECT city_id FROM with_ids WHERE city_id IS NOT NULL)
                                AND salerep_id IN (SELECT salerep_id FROM with_ids WHERE salerep_id IS NOT NULL), false) AS scope
      FROM master),
j AS (
  SELECT m.store_id AS m_id, up.store_id AS u_id, m.scope, m.city_id AS m_city, up.city_id AS u_city,
         m.store_status AS m_status, m.update_hour AS m_hour, m.update_time_off AS m_off,
         m.store_lb AS m_store_lb, up.store_lb AS u_store_lb, m.store_type_id AS m_store_type_id,
         up.store_type_id AS u_store_type_id, m.store_phone AS m_store_phone, up.store_phone AS u_store_phone,
         up.store_status AS u_status, m.visitday_id AS m_visitday_id, up.visitday_id AS u_visitday_id,
         m.salerep_id AS m_salerep_id, up.salerep_id AS u_salerep_id
  FROM m FULL OUTER JOIN up ON m.store_id = up.store_id),
a AS (
  SELECT *, CASE WHEN starts_with(coalesce(m_id, u_id), 'TEST') AND m_id IS NOT NULL THEN 'keep'
                 WHEN m_id IS NOT NULL AND u_id IS NOT NULL THEN 'update'
                 WHEN m_id IS NOT NULL AND scope THEN 'off'
                 WHEN u_id IS NOT NULL AND m_id IS NULL THEN 'insert'
                 ELSE 'keep' END AS action
  FROM j)
SELECT coalesce(m_id, u_id) AS store_id, action,
       CASE WHEN action IN ('update', 'insert') THEN u_store_lb ELSE m_store_lb END AS store_lb,
       CASE WHEN action = 'insert' THEN u_city ELSE m_city END AS city_id,
       CASE WHEN action IN ('update', 'insert') THEN u_salerep_id ELSE m_salerep_id END AS salerep_id,
       CASE WHEN action IN ('update', 'insert') THEN u_store_type_id ELSE m_store_type_id END AS store_type_id,
       CASE WHEN action IN ('update', 'insert') THEN u_store_phone ELSE m_store_phone END AS store_phone,
       CASE WHEN action IN ('update', 'insert') THEN u_status WHEN action = 'off' THEN 'OFF' ELSE m_status END AS store_status,
       CASE WHEN action IN ('update', 'insert') THEN u_visitday_id ELSE m_visitday_id END AS visitday_id,
       CASE WHEN action IN ('update', 'insert') OR (action = 'off' AND coalesce(m_status <> 'OFF', true))
            THEN stamp.t ELSE m_hour END AS update_hour,
       CASE WHEN action = 'off' AND coalesce(m_status <> 'OFF', true) THEN stamp.t ELSE m_off END AS update_time_off
FROM a, stamp"""

OUTLET_MASTER_LATEST = """
WITH d AS (SELECT DISTINCT * FROM outlets),
v AS (SELECT store_id, count(*) AS versions FROM d GROUP BY store_id),
top AS (SELECT * FROM d WHERE update_hour IS NOT DISTINCT FROM (SELECT max(update_hour) FROM d d2 WHERE d2.store_id IS NOT DISTINCT FROM d.store_id))
SELECT top.store_id, """ + ", ".join(
    f"CASE WHEN count({c}) = count(*) AND min({c}) = max({c}) THEN min({c}) END AS {c}"
    for c in ["store_lb", "city_id", "salerep_id", "store_status", "visitday_id", "update_hour"]) + """,
       any_value(v.versions) AS versions
FROM top JOIN v ON top.store_id IS NOT DISTINCT FROM v.store_id GROUP BY top.store_id"""

CURRENT_ROWS_CTE = """
d AS (SELECT DISTINCT * FROM outlets),
cur AS (SELECT * EXCLUDE (top) FROM (SELECT *, max(update_hour) OVER (PARTITION BY store_id) AS top FROM d)
        WHERE update_hour IS NOT DISTINCT FROM top)"""

EXPORT_OUTLET_MASTER_CSV = "WITH " + CURRENT_ROWS_CTE + """
SELECT """ + ", ".join(f"coalesce({c}, '') AS {c}" for c in [
    "store_id", "store_lb", "store_add", "city_id", "region_id", "store_phone", "store_type_id", "visitday_id",
    "store_status", "salerep_id"]) + """,
       coalesce(strftime(update_hour, '%Y-%m-%d %H:%M:%S'), '') AS update_hour,
       coalesce(CAST(gps_lat AS VARCHAR), '') AS gps_lat, coalesce(CAST(gps_lon AS VARCHAR), '') AS gps_lon
FROM cur"""

SCHEDULE_TEMPLATE = """
WITH d AS (SELECT DISTINCT * FROM outlets),
cur AS (SELECT * EXCLUDE (top) FROM (SELECT *, max(update_hour) OVER (PARTITION BY store_id) AS top FROM d)
        WHERE update_hour IS NOT DISTINCT FROM top),
act AS (SELECT * FROM cur WHERE marked_as_deleted = 0 AND store_status IN ('ON', 'ON1/2')
          AND NOT starts_with(store_id, 'TEST')),
one AS (SELECT * FROM act WHERE store_id IN (SELECT store_id FROM act GROUP BY store_id HAVING count(*) = 1)),
u AS (SELECT staff_id, any_value(username) AS username FROM staff_roster WHERE staff_id IS NOT NULL GROUP BY staff_id)
SELECT store_id, store_lb, store_hnumber, store_street, store_ward_lb, store_district_lb, city_id, region_id,
       store_type_id, store_owner_name, store_phone, store_status, u.username, """ + ", ".join(
    f"CASE WHEN list_contains(string_split(visitday_id, ' '), '{d}') THEN 'x' END AS visitday_id_{d.lower()}"
    for d in WEEKDAYS) + """
FROM one LEFT JOIN u ON one.salerep_id = u.staff_id"""

CLEAN_STORE_PHONES = """
SELECT store_phone, """ + phone("store_phone") + """ AS clean, count(DISTINCT store_id) AS n_stores
FROM outlets WHERE store_phone IS NOT NULL GROUP BY store_phone"""


def standard(x: str) -> str:
    return f"nullif(upper({squish(f'nfc_normalize({x})')}), '')"


STANDARDISE_STORE_NAMES = f"""
SELECT store_id, store_lb, store_add, {standard('store_lb')} AS name_clean, {standard('store_add')} AS add_clean
FROM (SELECT DISTINCT store_id, store_lb, store_add FROM outlets)"""

ASCII_STORE_NAMES = f"""
SELECT store_id, store_lb,
       {squish("replace(replace(strip_accents(nfc_normalize(store_lb)), 'đ', 'd'), 'Đ', 'D')")} AS ascii_lb
FROM (SELECT DISTINCT store_id, store_lb FROM outlets)"""

VISITDAY_FLAGS = """
SELECT store_id, visitday_id, """ + ", ".join(
    f"CAST(coalesce(list_contains(string_split(visitday_id, ' '), '{d}'), false) AS INTEGER) AS {d.lower()}"
    for d in WEEKDAYS) + """,
       CAST(coalesce(len(list_distinct(list_filter(string_split(visitday_id, ' '),
            lambda x: x IN ('Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat')))), 0) AS INTEGER) AS frequency
FROM (SELECT DISTINCT store_id, visitday_id FROM outlets)"""

STORE_VIEWER_LIST = """
WITH stores AS (SELECT DISTINCT store_id, salerep_id FROM outlets),
m AS (SELECT staff_id, any_value(supasm_id) AS a, any_value(suprsm_id) AS r, any_value(supsd_id) AS s
      FROM staff_roster WHERE staff_id IS NOT NULL GROUP BY staff_id),
x AS (SELECT coalesce(list(staff_id ORDER BY staff_id), []) AS ex FROM (
        SELECT DISTINCT staff_id FROM staff_roster WHERE user_role IN ('SD', 'ADMIN')
          AND coalesce(staff_status <> 'Inactive', true) AND staff_id IS NOT NULL)),
l AS (SELECT st.store_id, st.salerep_id,
             list_filter([m.a, m.r, m.s], lambda v: v IS NOT NULL) || x.ex AS lst
      FROM stores st LEFT JOIN m ON st.salerep_id = m.staff_id CROSS JOIN x),
e AS (SELECT store_id, salerep_id, lst[i] AS v, i FROM l, LATERAL generate_series(1, len(lst)) AS g(i)),
f AS (SELECT store_id, salerep_id, v, min(i) AS p FROM e GROUP BY ALL),
s AS (SELECT store_id, salerep_id, string_agg(v, ' ' ORDER BY p) AS viewers FROM f GROUP BY ALL)
SELECT l.store_id, l.salerep_id, coalesce(s.viewers, '') AS viewers
FROM l LEFT JOIN s ON l.store_id IS NOT DISTINCT FROM s.store_id AND l.salerep_id IS NOT DISTINCT FROM s.salerep_id"""

EXPORT_NEW_STORES_JSON = """
SELECT CAST(to_json([store_id, store_lb, store_add, city_id, salerep_id, opened_by, approve_status,
                     strftime(opened_at, '%Y-%m-%d %H:%M:%S')]::VARCHAR[]) AS VARCHAR) AS line
FROM (SELECT DISTINCT * FROM outlets WHERE opened_at IS NOT NULL)"""

NEW_STORE_APPROVALS = """
WITH o AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY update_hour DESC NULLS LAST,
                               approve_status ASC NULLS LAST, opened_by ASC NULLS LAST) AS rn
  FROM outlets WHERE opened_at IS NOT NULL AND store_id IS NOT NULL) WHERE rn = 1)
SELECT opened_by, approve_status, count(DISTINCT store_id) AS n_stores FROM o GROUP BY ALL
UNION ALL SELECT NULL, 'Total', count(DISTINCT store_id) FROM o"""

MANAGER_FANOUT = """
WITH o AS (SELECT DISTINCT store_id, opened_by FROM outlets WHERE opened_at IS NOT NULL),
sub AS (SELECT username, arg_min(staff_id, staff_id) AS sid, arg_min(supasm_id, staff_id) AS a,
               arg_min(suprsm_id, staff_id) AS r, arg_min(supsd_id, staff_id) AS s
        FROM staff_roster WHERE username IS NOT NULL GROUP BY username),
m AS (SELECT staff_id, any_value(supasm_id) AS a, any_value(suprsm_id) AS r, any_value(supsd_id) AS s
      FROM staff_roster WHERE staff_id IS NOT NULL GROUP BY staff_id),
rows AS (
  SELECT o.store_id, o.opened_by, sub.sid, t.role,
         CASE t.role WHEN 'SR' THEN sub.sid WHEN 'ASM' THEN sub.a WHEN 'RSM' THEN sub.r ELSE sub.s END AS salerep_id
  FROM o JOIN sub ON o.opened_by = sub.username
  CROSS JOIN (VALUES ('SR'), ('ASM'), ('RSM'), ('SD')) t(role)),
r2 AS (SELECT *, CASE WHEN salerep_id IS NULL OR trim(salerep_id) = '' OR lower(trim(salerep_id)) = 'vacant'
                      THEN sid ELSE salerep_id END AS sup_id FROM rows)
SELECT r2.store_id, r2.opened_by, r2.role, r2.salerep_id, r2.sup_id, m.a AS asm_id, m.r AS rsm_id, m.s AS sd_id
FROM r2 LEFT JOIN m ON r2.sup_id = m.staff_id"""


def _norm(x: str) -> str:
    return f"nullif(lower({squish(x)}), '')"


DUPLICATE_RULES = {
    "phone_visit_type": ["store_phone", "visitday_id", "store_type_id"],
    "visit_name": ["visitday_id", "store_lb"],
    "name_address": ["store_lb", "store_add"],
    "phone": ["store_phone"],
}

DUPLICATE_STORE_CANDIDATES = """
WITH s AS (SELECT DISTINCT store_id, """ + ", ".join(
    f"{_norm(c)} AS {c}" for c in ["store_lb", "store_add", "store_phone", "store_type_id", "visitday_id"]) + """
           FROM outlets WHERE store_id IS NOT NULL)
""" + "\nUNION\n".join(
    f"SELECT a.store_id AS store_id_a, b.store_id AS store_id_b, '{rule}' AS rule FROM s a JOIN s b ON "
    + " AND ".join(f"a.{c} = b.{c}" for c in cols) + " WHERE a.store_id < b.store_id"
    for rule, cols in DUPLICATE_RULES.items())


DUPLICATE_STORE_GROUPS = """
WITH s AS (SELECT DISTINCT store_id, """ + ", ".join(
    f"{_norm(c)} AS {c}" for c in ["store_lb", "store_add", "store_phone", "store_type_id", "visitday_id"]) + """
           FROM outlets WHERE store_id IS NOT NULL),
k AS (""" + "\nUNION\n".join(
    f"SELECT DISTINCT store_id, '{rule}' AS rule, CAST(to_json([" + ", ".join(cols) + "]) AS VARCHAR) AS key FROM s WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in cols) for rule, cols in DUPLICATE_RULES.items()) + """),
g AS (SELECT rule, key, count(*) AS group_size FROM k GROUP BY ALL HAVING count(*) > 1)
SELECT k.rule, k.key, k.store_id, g.group_size FROM k JOIN g USING (rule, key)"""

NEW_STORE_LIST = """
WITH opened AS (
  SELECT * FROM outlets WHERE opened_at IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY store_id ORDER BY update_hour DESC NULLS LAST) = 1),
staff AS (
  SELECT * FROM staff_roster WHERE marked_as_deleted = 0
  QUALIFY row_number() OVER (PARTITION BY username ORDER BY staff_id NULLS LAST) = 1)
SELECT DISTINCT CAST(o.opened_at AS DATE) AS opened_on, o.approve_status, o.store_id, o.store_lb, o.store_owner_name, o.store_phone,
       o.store_add, o.store_district_lb, o.region_id, s.staff_id, s.staff_lb, s.supasm_lb, s.suprsm_lb, s.supsd_lb, s.npp_id, s.npp_lb
FROM opened o LEFT JOIN staff s ON s.username = o.opened_by
WHERE o.store_id IS NOT NULL AND o.marked_as_deleted = 0 AND o.opened_by LIKE 'fs%'"""
