"""DuckDB SQL reference implementations of the audits, used for comparison in tests."""

from sitelabels.plans.core.duckdb_sql import (
    GROUP_MEMBERS_SQL,
    SCREENED_ROWS_SQL,
    code,
    number,
    unit,
)


def _foreign_key_check_sql(
    link_name: str,
    child_table: str,
    parent_table: str,
    key_expr: str,
    same_facility: bool = True,
) -> str:
    facility_condition = "p.facility_id = c.facility_id" if same_facility else "true"
    return f"""
SELECT '{link_name}' AS link, facility_id, count(*) AS child_rows, count(*) FILTER (target IS NULL) AS null_rows,
       count(target) FILTER (orphan) AS broken_rows, count(DISTINCT target) FILTER (orphan) AS broken_keys
FROM (
    SELECT *, NOT EXISTS (FROM {parent_table} p WHERE {facility_condition} AND {key_expr} = c.target) AS orphan
    FROM (SELECT facility_id, {key_expr} AS target FROM {child_table}) c
)
GROUP BY facility_id
"""


BROKEN_REFERENCES_SQL = "UNION ALL".join(
    [
        _foreign_key_check_sql("result_test", "results", "tests", "test_id"),
        _foreign_key_check_sql(
            "result_analyte", "results", "analytes", code("cas_rn"), same_facility=False
        ),
        _foreign_key_check_sql("test_sample", "tests", "samples", "sample_id"),
        _foreign_key_check_sql(
            "sample_location", "samples", "locations", code("sys_loc_code")
        ),
        _foreign_key_check_sql(
            "coordinate_location", "coordinates", "locations", code("sys_loc_code")
        ),
        _foreign_key_check_sql(
            "location_area", "locations", "subfacilities", code("subfacility_code")
        ),
    ]
)

SELECTION_FUNNEL_SQL = f"""
SELECT *, result_count / sum(result_count) OVER (PARTITION BY facility_id) AS share
FROM (
    SELECT r.facility_id,
           CASE WHEN t.test_id IS NULL THEN 'no_test'
                WHEN s.sample_id IS NULL THEN 'no_sample'
                WHEN a.cas_rn IS NULL THEN 'unknown_analyte'
                WHEN task_code IS NULL THEN 'no_task'
                WHEN coalesce({code("sample_type_code")}, '') NOT IN ('N', 'FD') THEN 'sample_type'
                WHEN {code("reportable_result")} IS DISTINCT FROM 'YES' THEN 'not_reportable'
                WHEN {code("result_type_code")} IS DISTINCT FROM 'TRG' THEN 'not_target'
                WHEN m.cas_rn IS NULL THEN 'not_in_group'
                WHEN {code("detect_flag")} IS DISTINCT FROM 'Y' THEN 'not_detected'
                ELSE 'listed' END AS outcome,
           count(*) AS result_count
    FROM results r
    LEFT JOIN tests t ON t.test_id = r.test_id AND t.facility_id = r.facility_id
    LEFT JOIN samples s ON s.sample_id = t.sample_id AND s.facility_id = r.facility_id
    LEFT JOIN analytes a ON {code("a.cas_rn")} = {code("r.cas_rn")}
    LEFT JOIN (FROM ({GROUP_MEMBERS_SQL}) WHERE grp_name = 'VOLATILES') m
        ON m.cas_rn = {code("r.cas_rn")} AND m.analytic_method = {code("t.analytic_method")}
        AND m.match_fraction = CASE {code("t.fraction")} WHEN 'N' THEN 'T' ELSE {code("t.fraction")} END
    GROUP BY ALL
)
"""

UNMAPPED_LOCATIONS_SQL = f"""
SELECT facility_id, sys_loc_code,
       CASE WHEN sys_loc_code IS NULL THEN 'no_location_code' WHEN has_coordinates THEN 'bad_number'
            WHEN others IS NULL THEN 'no_coordinates' ELSE 'other_type_only' END AS cause,
       coalesce(others, '') AS other_types, count(DISTINCT sample_id) AS sample_count,
       count(*) FILTER (detected) AS detect_count, count(*) FILTER (exceeds) AS exceed_count
FROM ({SCREENED_ROWS_SQL})
LEFT JOIN (
    SELECT facility_id, {code("sys_loc_code")} AS sys_loc_code,
           string_agg({code("coord_type_code")}, '|' ORDER BY {code("coord_type_code")}) AS others
    FROM coordinates WHERE {code("coord_type_code")} != 'PLANE-FT' GROUP BY ALL
) USING (facility_id, sys_loc_code)
WHERE x_coord IS NULL OR y_coord IS NULL
GROUP BY ALL
"""

UNIT_MISMATCH_AUDIT_SQL = f"""
SELECT facility_id, cas_rn, result_unit, level_unit, action_level IS NOT NULL AS comparable, count(*) AS detect_count,
       count(*) FILTER (exceeds) AS exceed_count,
       count(*) FILTER (result_value >= listed AND NOT exceeds) AS false_alarms,
       count(*) FILTER (result_value < listed AND exceeds) AS missed
FROM ({SCREENED_ROWS_SQL})
JOIN (
    SELECT {code("param_code")} AS cas_rn, {number("action_level")} AS listed, {unit("unit")} AS level_unit
    FROM action_levels WHERE {code("action_level_code")} = 'WATER-2021'
) USING (cas_rn)
WHERE detected AND result_value IS NOT NULL AND listed IS NOT NULL
    AND coalesce(upper(level_unit) != upper(result_unit), true)
GROUP BY ALL
"""

CHAINED_UNIT_CONVERSION_SQL = f"""
WITH RECURSIVE routes(visited, total_factor) AS (
    SELECT ['ug/l'], 1::DOUBLE
    UNION ALL
    SELECT list_prepend({unit("from_unit")}, visited), total_factor * factor::DOUBLE
    FROM routes JOIN unit_factors ON {unit("to_unit")} = visited[1]
    WHERE NOT list_contains(visited, {unit("from_unit")})
),
best AS (
    SELECT visited[1] AS result_unit, (len(visited) - 1)::INT AS step_count, total_factor FROM routes
    QUALIFY row_number() OVER (PARTITION BY visited[1] ORDER BY len(visited), total_factor) = 1
)
SELECT result_id, facility_id, best.*, ({number("result_text")})::DOUBLE * total_factor AS converted_value
FROM results r JOIN best ON best.result_unit = {unit("r.result_unit")}
WHERE step_count >= 2
"""
