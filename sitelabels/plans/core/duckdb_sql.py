"""DuckDB reference queries for the core tables, used in tests. Other packages' queries build on these."""


def code(column: str) -> str:
    return f"upper(rtrim({column}, ' '))"


def unit(column: str) -> str:
    return f"lower(rtrim({column}, ' '))"


def number(text: str) -> str:
    pattern = r" *-?[0-9]{1,10}(\.[0-9]{1,8})? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast(trim({text}, ' ') AS DECIMAL(18, 8)) END"


def plain(value: str) -> str:
    return rf"regexp_replace({value}::VARCHAR, '\.?0*$', '')"


def scaled_integer_sql(value: str) -> str:
    """Return SQL that scales a converted value by 10^17 to an integer, for exact arithmetic."""
    return f"replace(({value})::DECIMAL(38, 17)::VARCHAR, '.', '')::HUGEINT"


def cast_doubles_sql(*columns: str) -> str:
    return ", ".join(f"{column}::DOUBLE AS {column}" for column in columns)


SERIES_KEYS_SQL = "facility_id, sys_loc_code, cas_rn, match_fraction"

GOVERNING_ORDER_SQL = "detected DESC, CASE WHEN detected THEN -result_value ELSE result_value END, result_id"

GROUP_MEMBERS_SQL = f"""
SELECT DISTINCT {code("grp_name")} AS grp_name, {code("analytic_method")} AS analytic_method,
       {code("fraction")} AS match_fraction, {code("g.cas_rn")} AS cas_rn,
       rtrim(coalesce(parameter_name, chemical_name), ' ') AS display_name
FROM method_groups g LEFT JOIN analytes a ON {code("a.cas_rn")} = {code("g.cas_rn")}
"""


def flat_results_sql(report_unit: str = "ug/l", results: str = "results") -> str:
    """Return SQL that joins each result to its test, sample, analyte and location, with exact unit conversion."""
    return f"""
SELECT r.result_id, r.facility_id, s.sample_id, r.test_id, {code("s.sys_sample_code")} AS sys_sample_code,
       {code("s.sys_loc_code")} AS sys_loc_code, rtrim(l.loc_name, ' ') AS loc_name,
       {code("l.subfacility_code")} AS subfacility_code, {code("s.task_code")} AS task_code,
       {code("s.sample_type_code")} AS sample_type_code, {code("s.matrix_code")} AS matrix_code,
       s.sample_date, s.start_depth, s.end_depth, {code("t.analytic_method")} AS analytic_method,
       {code("t.fraction")} AS fraction, {code("r.cas_rn")} AS cas_rn, rtrim(a.chemical_name, ' ') AS chemical_name,
       r.result_text, {number("r.result_text")} * coalesce(f.factor, 1) AS result_value,
       CASE WHEN f.factor IS NULL THEN {unit("r.result_unit")} ELSE '{report_unit}' END AS result_unit,
       {code("r.detect_flag")} AS detect_flag, {code("r.reportable_result")} AS reportable_result,
       {code("r.result_type_code")} AS result_type_code, {code("r.validated_yn")} AS validated_yn,
       r.reporting_qualifier, r.interpreted_qualifiers,
       {number("c.x_coord")} AS x_coord, {number("c.y_coord")} AS y_coord,
       f.factor IS NOT NULL AS converted, c.facility_id IS NOT NULL AS has_coordinates, r.loaded_at,
       {code("s.parent_sample_code")} AS parent_sample_code, {unit("s.depth_unit")} AS depth_unit, a.equivalence_factor
FROM {results} r
JOIN tests t ON t.test_id = r.test_id AND t.facility_id = r.facility_id
JOIN samples s ON s.sample_id = t.sample_id AND s.facility_id = t.facility_id
JOIN analytes a ON {code("a.cas_rn")} = {code("r.cas_rn")}
LEFT JOIN (FROM unit_factors WHERE {unit("to_unit")} = '{report_unit}' AND {unit("from_unit")} != '{report_unit}') f
    ON {code("f.from_unit")} = {code("r.result_unit")}
LEFT JOIN locations l ON l.facility_id = s.facility_id AND {code("l.sys_loc_code")} = {code("s.sys_loc_code")}
LEFT JOIN (FROM coordinates WHERE {code("coord_type_code")} = 'PLANE-FT') c
    ON c.facility_id = s.facility_id AND {code("c.sys_loc_code")} = {code("s.sys_loc_code")}
"""


def action_levels_sql(report_unit: str = "ug/l") -> str:
    return f"""
SELECT {code("action_level_code")} AS action_level_code, {code("param_code")} AS cas_rn,
       {number("action_level")} * coalesce(factor, 1) AS action_level,
       CASE WHEN factor IS NULL THEN {unit("unit")} ELSE '{report_unit}' END AS result_unit
FROM action_levels
LEFT JOIN (FROM unit_factors WHERE {unit("to_unit")} = '{report_unit}' AND {unit("from_unit")} != '{report_unit}')
    ON {code("from_unit")} = {code("unit")}
"""


def screened_rows_sql(
    method_group: str = "WATER",
    level_set: str = "WATER-2021",
    report_unit: str = "ug/l",
    reportable: str = "YES",
    results: str = "results",
) -> str:
    """Return SQL for a group's reportable target results with levels and flags. `reportable` is a LIKE pattern."""
    return f"""
SELECT v.*, m.grp_name, m.match_fraction, m.display_name, l.action_level,
       coalesce(v.detect_flag = 'Y', false) AS detected,
       coalesce(v.detect_flag = 'Y' AND v.result_value >= l.action_level, false) AS exceeds,
       v.sample_date::DATE AS sample_day
FROM ({flat_results_sql(report_unit, results)}) v
JOIN ({GROUP_MEMBERS_SQL}) m ON m.grp_name = '{method_group}' AND m.analytic_method = v.analytic_method AND m.cas_rn = v.cas_rn
    AND m.match_fraction = CASE v.fraction WHEN 'N' THEN 'T' ELSE v.fraction END
LEFT JOIN (FROM ({action_levels_sql(report_unit)}) WHERE action_level_code = '{level_set}') l
    ON l.cas_rn = v.cas_rn AND upper(l.result_unit) = upper(v.result_unit)
WHERE v.task_code IS NOT NULL AND v.sample_type_code IN ('N', 'FD') AND v.result_type_code = 'TRG'
    AND v.reportable_result LIKE '{reportable}'
"""


def labelled_rows_sql(screened_sql: str) -> str:
    """Return SQL that adds the label text and cell columns to screened rows."""
    return f"""
SELECT *,
       coalesce(CASE WHEN exceeds THEN '<bol>' || result_label || '</bol>' ELSE result_label END, '') AS label_cell,
       coalesce({plain("result_value")}, '') AS value_cell, coalesce({plain("action_level")}, 'NL') AS level_cell,
       detected::INT::VARCHAR AS detect_cell, exceeds::INT::VARCHAR AS exceed_cell
FROM (
    SELECT *, CASE WHEN trim(result_text, ' ') != '' THEN concat_ws(' ',
        CASE WHEN detect_flag = 'N' THEN '<' END,
        CASE WHEN result_value IS NULL THEN figure ELSE
            regexp_extract(figure, '^-?')
            || ltrim(reverse(regexp_replace(reverse(regexp_extract(figure, '[0-9]+')), '(...)', '\\1,', 'g')), ',')
            || regexp_extract(figure, '[.].*') END,
        coalesce(nullif(trim(replace(replace(reporting_qualifier, '+', ''), '-', ''), ' '), ''),
                 nullif(trim(interpreted_qualifiers, ' '), ''))) END AS result_label
    FROM (
        SELECT *, coalesce(CASE WHEN converted THEN {plain("result_value")} END, trim(result_text, ' ')) AS figure
        FROM ({screened_sql})
    )
)
"""


def daily_rows_sql(screened_sql: str) -> str:
    """Return SQL that selects the governing screened row for each series and day."""
    return f"""
SELECT *, count(*) OVER (PARTITION BY {SERIES_KEYS_SQL}, sample_day) AS candidate_count
FROM ({screened_sql})
WHERE sys_loc_code IS NOT NULL AND sample_day IS NOT NULL AND detect_flag IN ('Y', 'N')
    AND result_value IS NOT NULL AND result_unit = 'ug/l'
QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS_SQL}, sample_day ORDER BY {GOVERNING_ORDER_SQL}) = 1
"""


SCREENED_ROWS_SQL = screened_rows_sql()
DAILY_ROWS_SQL = daily_rows_sql(SCREENED_ROWS_SQL)

RESULTS_VIEW_SQL = f"""
SELECT * EXCLUDE (converted, has_coordinates, loaded_at, parent_sample_code, depth_unit, equivalence_factor)
         REPLACE ({cast_doubles_sql("result_value", "x_coord", "y_coord")})
FROM ({flat_results_sql()})
"""

SCREENED_RESULTS_SQL = f"""
SELECT result_id, facility_id, sample_id, sys_sample_code, sys_loc_code, task_code, sample_type_code, sample_date,
       analytic_method, fraction, match_fraction, cas_rn, chemical_name, {cast_doubles_sql("result_value")}, result_unit,
       detect_flag, {cast_doubles_sql("action_level")}, detected, exceeds
FROM ({SCREENED_ROWS_SQL})
"""

RESULT_LABELS_SQL = f"""
SELECT result_id, result_label, label_cell, value_cell, level_cell, detect_cell, exceed_cell
FROM ({labelled_rows_sql(SCREENED_ROWS_SQL)})
"""

DAILY_VALUES_SQL = f"""
SELECT {SERIES_KEYS_SQL}, sample_day, result_id, task_code, {cast_doubles_sql("result_value", "action_level")}, detected, exceeds,
       candidate_count
FROM ({DAILY_ROWS_SQL})
"""
