"""DuckDB SQL reference implementations of the reports for tests, built on long tables and window functions."""

from sitelabels.plans.core.duckdb_sql import (
    GOVERNING_ORDER_SQL,
    SCREENED_ROWS_SQL,
    SERIES_KEYS_SQL,
    code,
    daily_rows_sql,
    cast_doubles_sql,
    labelled_rows_sql,
    plain,
    screened_rows_sql,
    unit,
)

_SLOT_ORDER = "upper(chemical_name), cas_rn, result_id"
_SEVERITY_ORDER = "exceeds DESC, detected DESC, result_value DESC NULLS LAST, result_id"
_LOCATION_PARTITION = "PARTITION BY facility_id, sys_loc_code"
_DEPTH_TEXT_SQL = (
    f"nullif(concat_ws('-', {plain('start_depth')}, {plain('end_depth')}), '')"
)
_PADDED_NAME_SQL = "coalesce(rpad(shown_name, name_width, ' '), shown_name)"
_FORMATTED_COLUMNS = f"""
* REPLACE (strftime(sample_date, '%m/%d/%Y') AS sample_date, {cast_doubles_sql("x_coord", "y_coord")}),
grp_name AS mth_grp_name, CASE sample_type_code WHEN 'FD' THEN '(dup)' ELSE 'primary' END AS sample_type
"""

_NUMBERED_TASKS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY task_code)::INT AS task_id
FROM (SELECT DISTINCT facility_id, {code("task_code")} AS task_code FROM samples WHERE task_code IS NOT NULL)
"""


def _long_table_sql(long_rows_sql: str, header_cols: str) -> str:
    """Build SQL that keeps the most severe row per header and slot. Placeholders have null result columns."""
    result_cols = "result_id cas_rn chemical_name result_label value_cell level_cell detected exceeds".split()
    result_cols += [
        "reporting_qualifier",
        "interpreted_qualifiers",
        "action_level_unit",
    ]
    return f"""
SELECT {header_cols}, task_id, slot::INT AS slot,
       {", ".join(f"CASE WHEN slot > 0 THEN {name} END AS {name}" for name in result_cols)},
       slot IS NULL AS is_placeholder
FROM (
    SELECT * REPLACE (shown_name AS chemical_name), IF(level_cell = 'NL', NULL, result_unit) AS action_level_unit
    FROM (SELECT {_FORMATTED_COLUMNS} FROM ({long_rows_sql})) JOIN ({_NUMBERED_TASKS_SQL}) USING (facility_id, task_code)
    QUALIFY row_number() OVER (PARTITION BY {header_cols}, slot ORDER BY {_SEVERITY_ORDER}) = 1
)
"""


def _wide_table_sql(
    long_rows_sql: str,
    header_cols: str,
    pad_labels: bool,
    placeholder_name: str = "'No Detections'",
) -> str:
    """Build SQL that pivots long rows with `slot` (null for placeholders), `shown_name` and `units` columns."""
    label_expr = (
        "coalesce(rpad(result_label, label_width, ' '), result_label)"
        if pad_labels
        else "result_label"
    )
    cell_exprs = {
        "chem_cells": (_PADDED_NAME_SQL, placeholder_name),
        "label_cells": (
            f"CASE WHEN exceeds THEN '<bol>' || {label_expr} || '</bol>' ELSE {label_expr} END",
            "'--'",
        ),
        "value_cells": ("value_cell", "''"),
        "level_cells": ("level_cell", "''"),
        "detect_cells": ("detect_cell", "''"),
        "exceed_cells": ("exceed_cell", "''"),
    }
    cell_aggs = ", ".join(
        f"first(CASE WHEN slot IS NULL THEN {placeholder_expr} ELSE {value_expr} END ORDER BY {_SEVERITY_ORDER})"
        f" FILTER (slot = position OR slot IS NULL) AS {name}"
        for name, (value_expr, placeholder_expr) in cell_exprs.items()
    )
    return f"""
WITH long_rows AS ({long_rows_sql}),
measured AS (
    SELECT {_FORMATTED_COLUMNS},
           CASE WHEN sys_loc_code IS NOT NULL THEN max(length(shown_name)) OVER ({_LOCATION_PARTITION}) + 3 END::INT
               AS name_width,
           CASE WHEN sys_loc_code IS NOT NULL THEN max(length(result_label)) OVER ({_LOCATION_PARTITION}) END::INT
               AS label_width
    FROM long_rows
),
positions AS (SELECT unnest(range(1, coalesce(max(slot), 1) + 1)) AS position FROM long_rows)
SELECT {header_cols}, {", ".join(f"list(coalesce({name}, '') ORDER BY position) AS {name}" for name in cell_exprs)}
FROM (SELECT {header_cols}, position, {cell_aggs} FROM measured, positions GROUP BY {header_cols}, position)
GROUP BY {header_cols}
"""


def _detects_with_placeholders_sql(
    rows_sql: str, name_expr: str, placeholder_name: str, placeholder_label: str
) -> str:
    return f"""
WITH chosen AS ({rows_sql})
SELECT *, {name_expr} AS shown_name, result_unit AS units,
       row_number() OVER (PARTITION BY sample_id ORDER BY {_SLOT_ORDER}) AS slot
FROM chosen WHERE detected
UNION ALL
SELECT * REPLACE ({placeholder_label} AS result_label), {placeholder_name}, '--', NULL
FROM chosen
WHERE sample_type_code = 'N' AND detect_flag = 'N' AND sample_id NOT IN (SELECT sample_id FROM chosen WHERE detected)
"""


def _detects_rows_sql(results: str = "results", keep: str = "true") -> str:
    rows_sql = f"FROM ({labelled_rows_sql(screened_rows_sql('VOLATILES', results=results))}) WHERE {keep}"
    return _detects_with_placeholders_sql(rows_sql, "chemical_name", "NULL", "NULL")


_DETECTS_HEADER = """facility_id, sample_id, task_code, mth_grp_name, sys_sample_code, sys_loc_code, sample_type,
                     sample_date, x_coord, y_coord, units"""


def detects_table_sql(results: str = "results", keep: str = "true") -> str:
    return _wide_table_sql(
        _detects_rows_sql(results, keep), _DETECTS_HEADER, pad_labels=False
    )


DETECTS_REPORT_SQL = detects_table_sql()

DETECTS_LONG_TABLE_SQL = _long_table_sql(_detects_rows_sql(), _DETECTS_HEADER)

VALIDATED_DETECTS_REPORT_SQL = f"""
SELECT report.*, withheld_detects
FROM ({detects_table_sql(keep="NOT detected OR validated_yn = 'Y'")}) report
JOIN (
    SELECT sample_id, count(*) FILTER (detected AND validated_yn IS DISTINCT FROM 'Y') AS withheld_detects
    FROM ({screened_rows_sql("VOLATILES")}) GROUP BY sample_id
) USING (sample_id)
"""

DETECTED_SAMPLES_SQL = f"""
SELECT sample_id, facility_id, task_code, sys_sample_code, sys_loc_code, count(*) AS detect_count
FROM ({screened_rows_sql("VOLATILES")}) WHERE detected GROUP BY ALL
"""

CLEAN_SAMPLE_STATUS_SQL = f"""
WITH chosen AS ({screened_rows_sql("VOLATILES")})
SELECT sample_id, CASE validated_yn WHEN 'Y' THEN 'No Detections' ELSE 'Data not yet available' END AS status,
       facility_id, task_code, sys_sample_code, sys_loc_code, count(*) AS nondetect_count
FROM chosen
WHERE sample_type_code = 'N' AND detect_flag = 'N' AND sample_id NOT IN (SELECT sample_id FROM chosen WHERE detected)
GROUP BY ALL
"""

_DISSOLVED_AROMATICS_SQL = f"""
SELECT r.*, rtrim(a.subfacility_name, ' ') AS subfacility_name, left(loc_name, 30) AS location_name
FROM ({labelled_rows_sql(screened_rows_sql("AROMATICS"))}) r
LEFT JOIN subfacilities a ON a.facility_id = r.facility_id AND {code("a.subfacility_code")} = r.subfacility_code
WHERE match_fraction = 'D'
"""

_SUBFACILITY_ROWS_SQL = _detects_with_placeholders_sql(
    _DISSOLVED_AROMATICS_SQL,
    "display_name",
    "'All ND'",
    "CASE validated_yn WHEN 'Y' THEN 'No Detections' END",
)

_SUBFACILITY_HEADER = """facility_id, sample_id, subfacility_name, task_code, mth_grp_name, sys_sample_code,
                         sys_loc_code, location_name, sample_type, sample_date, x_coord, y_coord, units"""

SUBFACILITY_REPORT_SQL = _wide_table_sql(
    _SUBFACILITY_ROWS_SQL,
    _SUBFACILITY_HEADER,
    pad_labels=True,
    placeholder_name=_PADDED_NAME_SQL,
)

SUBFACILITY_LONG_TABLE_SQL = _long_table_sql(_SUBFACILITY_ROWS_SQL, _SUBFACILITY_HEADER)

_SCREENED_FUELS_SQL = screened_rows_sql("FUELS", reportable="Y%")


def _fraction_rows_sql(detect_flags: str) -> str:
    return f"""
WITH chosen AS ({labelled_rows_sql(_SCREENED_FUELS_SQL)}), listed AS (FROM chosen WHERE detect_flag IN ({detect_flags}))
SELECT *, chemical_name AS shown_name, result_unit AS units, fraction AS total_or_dissolved
FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id, fraction ORDER BY {_SLOT_ORDER}) AS slot FROM listed
    UNION ALL BY NAME
    SELECT DISTINCT sample_id, facility_id, grp_name, task_code, sys_sample_code, sys_loc_code, sample_type_code,
           start_depth, sample_date, x_coord, y_coord, 'no detections' AS chemical_name, 'no detections' AS cas_rn,
           '--' AS result_label, false AS exceeds
    FROM chosen WHERE has_coordinates AND sample_id NOT IN (SELECT sample_id FROM listed)
)
"""


_FRACTION_HEADER = """facility_id, sample_id, task_code, mth_grp_name, sys_sample_code, sys_loc_code, sample_type,
                      sample_date, total_or_dissolved, x_coord, y_coord, units"""

FRACTION_REPORT_SQL = _wide_table_sql(
    _fraction_rows_sql("'Y'"), _FRACTION_HEADER, pad_labels=True
)

FRACTION_REPORT_WITH_NONDETECTS_SQL = _wide_table_sql(
    _fraction_rows_sql("'Y', 'N'"), _FRACTION_HEADER, pad_labels=True
)

FRACTION_LONG_TABLE_SQL = f"""
WITH tasks AS ({_NUMBERED_TASKS_SQL})
SELECT sample_id, result_id, facility_id, grp_name AS mth_grp_name, task_code, task_id, sys_sample_code, sys_loc_code,
       sample_type_code, start_depth, strftime(sample_date, '%m/%d/%Y') AS sample_date,
       {cast_doubles_sql("x_coord", "y_coord")}, slot::INT AS slot, fraction, chemical_name, cas_rn, result_label,
       {cast_doubles_sql("result_value")}, result_unit, {cast_doubles_sql("action_level")}, detected, exceeds, reporting_qualifier,
       interpreted_qualifiers, slot IS NULL AS is_placeholder
FROM ({_fraction_rows_sql("'Y'")}) JOIN tasks USING (facility_id, task_code)
"""

SAMPLE_ROSTER_SQL = f"""
SELECT DISTINCT sample_id, facility_id, sys_sample_code, sys_loc_code, matrix_code, sample_date, start_depth,
       {cast_doubles_sql("x_coord", "y_coord")}
FROM ({_SCREENED_FUELS_SQL}) WHERE has_coordinates
"""

_DEPTH_ROWS_SQL = f"""
SELECT *, chemical_name AS shown_name, result_unit AS units, {_DEPTH_TEXT_SQL} AS sample_depth,
       dense_rank() OVER ({_LOCATION_PARTITION}, sample_type_code, start_depth ORDER BY upper(chemical_name)) AS slot
FROM ({labelled_rows_sql(screened_rows_sql("VAPORS", "VAPOR-2020", "ug/m3", "Y%"))})
"""

_DEPTH_HEADER = """facility_id, task_code, mth_grp_name, sys_loc_code, sample_type, sample_date, x_coord, y_coord,
                   units, sample_depth"""

DEPTH_REPORT_SQL = _wide_table_sql(_DEPTH_ROWS_SQL, _DEPTH_HEADER, pad_labels=True)

DEPTH_LONG_TABLE_SQL = _long_table_sql(_DEPTH_ROWS_SQL, _DEPTH_HEADER)

DEPTH_INTERVAL_LABELS_SQL = f"""
SELECT facility_id, sys_loc_code,
       row_number() OVER (
           {_LOCATION_PARTITION} ORDER BY depth_unit NULLS FIRST, start_depth NULLS FIRST, end_depth NULLS FIRST
       )::INT AS interval_no,
       depth_unit, start_depth, end_depth, concat({_DEPTH_TEXT_SQL}, ' (' || depth_unit || ')') AS depth_label,
       sample_count, last_sampled
FROM (
    SELECT facility_id, {code("sys_loc_code")} AS sys_loc_code, {unit("depth_unit")} AS depth_unit, start_depth,
           end_depth, count(*) AS sample_count, strftime(max(sample_date), '%m/%d/%Y') AS last_sampled
    FROM samples
    WHERE {code("sample_type_code")} IN ('N', 'FD') AND sys_loc_code IS NOT NULL
        AND (start_depth IS NOT NULL OR end_depth IS NOT NULL)
    GROUP BY ALL
)
"""

EXPORT_MAP_CALLOUTS_SQL = f"""
SELECT sample_id, units, facility_id, task_code, sys_loc_code, x_coord, y_coord,
       concat_ws(' ', sys_loc_code, sample_date, sample_type) AS heading,
       CASE WHEN len(lines) = 0 THEN 'No Detections' ELSE array_to_string(lines, chr(10)) END AS callout,
       greatest(len(lines), 1)::INT AS line_count, list_contains(exceed_cells, '1') AS has_exceedance
FROM (
    SELECT *, [chem_cells[i] || label_cells[i] FOR i IN range(1, len(chem_cells) + 1) IF detect_cells[i] != ''] AS lines
    FROM ({DETECTS_REPORT_SQL}) WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL
)
"""

REPORT_DIMENSIONS_SQL = f"""
SELECT *, max(max_analytes) OVER (PARTITION BY facility_id) AS facility_slots
FROM (
    SELECT facility_id, sys_loc_code, max(analytes) AS max_analytes, max(detects) AS max_detects,
           max(depth_rows) AS max_depth_rows, max(length(chemical_name))::INT AS name_width,
           max(length(result_label))::INT AS label_width
    FROM (
        SELECT *, count(*) OVER (PARTITION BY sample_id) AS analytes,
               count(*) FILTER (detected) OVER (PARTITION BY sample_id) AS detects,
               count(coalesce(start_depth, end_depth))
                   OVER ({_LOCATION_PARTITION}, task_code, sample_type_code, sample_day) AS depth_rows
        FROM ({labelled_rows_sql(SCREENED_ROWS_SQL)})
    )
    GROUP BY ALL
)
"""

_DAILY_LABELS_SQL = daily_rows_sql(labelled_rows_sql(SCREENED_ROWS_SQL))

LATEST_AND_PEAK_LABELS_SQL = f"""
SELECT {SERIES_KEYS_SQL}, chemical_name, {cast_doubles_sql("x_coord", "y_coord")}, count(*) AS day_count, max(sample_day) AS latest_day,
       arg_max(label_cell, sample_day) AS latest_label, arg_max(exceeds, sample_day) AS exceeds_now,
       last(sample_day ORDER BY result_value, sample_day) FILTER (detected) AS peak_day,
       last(label_cell ORDER BY result_value, sample_day) FILTER (detected) AS peak_label
FROM ({_DAILY_LABELS_SQL}) GROUP BY ALL HAVING bool_or(detected)
"""

TASK_HISTORY_LABELS_SQL = f"""
WITH days AS ({_DAILY_LABELS_SQL}),
cells AS (SELECT {SERIES_KEYS_SQL}, task_code, first(label_cell ORDER BY {GOVERNING_ORDER_SQL}) AS cell FROM days GROUP BY ALL)
SELECT {SERIES_KEYS_SQL}, chemical_name, list(task_code ORDER BY task_code) AS task_codes,
       list(coalesce(cell, '') ORDER BY task_code) AS label_cells
FROM (SELECT DISTINCT {SERIES_KEYS_SQL}, chemical_name FROM days WHERE detected)
JOIN (SELECT DISTINCT facility_id, sys_loc_code, task_code FROM days) USING (facility_id, sys_loc_code)
LEFT JOIN cells USING ({SERIES_KEYS_SQL}, task_code)
GROUP BY ALL
"""

ANALYTE_CROSSTAB_SQL = f"""
SELECT sample_id, match_fraction, facility_id, sys_sample_code, sys_loc_code, sample_day,
       first(label_cell ORDER BY {_SEVERITY_ORDER}) FILTER (cas_rn = 'X6399-60-1') AS orvanium,
       first(label_cell ORDER BY {_SEVERITY_ORDER}) FILTER (cas_rn = 'X7012-97-8') AS brelium,
       first(label_cell ORDER BY {_SEVERITY_ORDER}) FILTER (cas_rn = 'X7625-45-5') AS kestrium,
       first(label_cell ORDER BY {_SEVERITY_ORDER}) FILTER (cas_rn = 'X8238-82-2') AS tavrite,
       first(label_cell ORDER BY {_SEVERITY_ORDER}) FILTER (cas_rn = 'X8851-30-9') AS zundium,
       count(DISTINCT cas_rn) FILTER (
           exceeds AND cas_rn IN ('X6399-60-1', 'X7012-97-8', 'X7625-45-5', 'X8238-82-2', 'X8851-30-9')
       )::INT AS exceeding_analytes
FROM ({labelled_rows_sql(screened_rows_sql("METALS"))}) GROUP BY ALL
"""
