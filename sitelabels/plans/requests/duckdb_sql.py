"""DuckDB SQL reference implementations of the request parameter jobs, used in parity tests."""

from sitelabels.plans.core.duckdb_sql import GROUP_MEMBERS_SQL, code


def _explode_list_sql(column: str) -> str:
    return f"""
SELECT DISTINCT request_id, upper(trim(item, ' ')) AS item
FROM (SELECT request_id, unnest(string_split({column}, '|')) AS item FROM report_requests)
WHERE trim(item, ' ') != ''
"""


REQUEST_TASKS_SQL = f"""
SELECT request_id, task_code, row_number() OVER (PARTITION BY request_id ORDER BY task_code)::INT AS task_id,
       sample_count
FROM report_requests r
JOIN (
    SELECT facility_id, {code("task_code")} AS task_code, count(*) AS sample_count
    FROM samples WHERE task_code IS NOT NULL GROUP BY ALL
) USING (facility_id)
WHERE task_codes IS NULL OR task_code IN (SELECT item FROM ({_explode_list_sql("task_codes")}) i WHERE i.request_id = r.request_id)
"""

REQUEST_GROUP_MEMBERS_SQL = f"""
SELECT request_id, m.analytic_method, m.match_fraction AS fraction, m.cas_rn, display_name,
       (SELECT count(*) FROM results x JOIN tests t USING (facility_id, test_id)
        WHERE x.facility_id = r.facility_id AND {code("x.cas_rn")} = m.cas_rn
            AND {code("t.analytic_method")} = m.analytic_method
            AND CASE {code("t.fraction")} WHEN 'N' THEN 'T' ELSE {code("t.fraction")} END = m.match_fraction
       ) AS result_count
FROM report_requests r JOIN ({GROUP_MEMBERS_SQL}) m ON m.grp_name = {code("r.grp_name")}
WHERE chemical_names IS NULL
    OR upper(display_name) IN (SELECT item FROM ({_explode_list_sql("chemical_names")}) i WHERE i.request_id = r.request_id)
"""

REQUEST_CHECKS_SQL = f"""
SELECT request_id, 'unknown_kind' AS problem, '' AS item FROM report_requests
WHERE coalesce({code("report_kind")}, '') NOT IN ('DETECTS', 'SUBFACILITY', 'FRACTION', 'DEPTH')
UNION ALL
SELECT request_id, 'unknown_facility', '' FROM report_requests r
WHERE NOT EXISTS (FROM samples s WHERE s.facility_id = r.facility_id)
UNION ALL
SELECT request_id, 'unknown_group', '' FROM report_requests r
WHERE NOT EXISTS (FROM method_groups g WHERE {code("g.grp_name")} = {code("r.grp_name")})
UNION ALL
SELECT request_id, 'unknown_level_set', '' FROM report_requests r
WHERE NOT EXISTS (FROM action_levels l WHERE {code("l.action_level_code")} = {code("r.action_level_code")})
UNION ALL
SELECT request_id, 'unknown_coord_type', '' FROM report_requests r
WHERE NOT EXISTS (
    FROM coordinates c WHERE c.facility_id = r.facility_id AND {code("c.coord_type_code")} = {code("r.coord_type_code")}
)
UNION ALL
SELECT request_id, 'unknown_unit', '' FROM report_requests r
WHERE NOT EXISTS (FROM unit_factors WHERE {code("to_unit")} = {code("r.units")})
UNION ALL
SELECT request_id, 'unknown_task', item FROM report_requests r JOIN ({_explode_list_sql("task_codes")}) USING (request_id)
WHERE NOT EXISTS (FROM samples s WHERE s.facility_id = r.facility_id AND {code("s.task_code")} = item)
UNION ALL
SELECT request_id, 'unknown_chemical', item FROM report_requests r JOIN ({_explode_list_sql("chemical_names")}) USING (request_id)
WHERE NOT EXISTS (FROM ({GROUP_MEMBERS_SQL}) m WHERE m.grp_name = {code("r.grp_name")} AND upper(display_name) = item)
"""
