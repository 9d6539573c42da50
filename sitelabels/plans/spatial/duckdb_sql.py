"""Brute-force DuckDB reference queries for testing the spatial jobs on small datasets."""

from sitelabels.plans.core.duckdb_sql import code, number, screened_rows_sql
from sitelabels.plans.reports.duckdb_sql import EXPORT_MAP_CALLOUTS_SQL
from sitelabels.plans.summaries.duckdb_sql import CLASSIFIED_LOCATIONS_SQL

_TICKS_PER_FOOT_SQL = "100000000::HUGEINT"

_POINTS_SQL = f"""
SELECT *, replace(x_coord::VARCHAR, '.', '')::HUGEINT AS x, replace(y_coord::VARCHAR, '.', '')::HUGEINT AS y
FROM ({CLASSIFIED_LOCATIONS_SQL}) WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL
"""

_SQUARED_DISTANCE_SQL = "(a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)"


def _coordinates_sql(coord_type: str) -> str:
    return f"""
SELECT facility_id, {code("sys_loc_code")} AS sys_loc_code, {number("x_coord")} AS x, {number("y_coord")} AS y
FROM coordinates WHERE {code("coord_type_code")} = '{coord_type}' AND x IS NOT NULL AND y IS NOT NULL
"""


NEAREST_CLEAN_LOCATION_SQL = f"""
WITH points AS ({_POINTS_SQL})
SELECT facility_id, a.sys_loc_code, b.sys_loc_code AS nearest_loc_code, b.status AS nearest_status,
       sqrt({_SQUARED_DISTANCE_SQL}) / 1e8 AS distance_ft
FROM (FROM points WHERE status = 'exceeding') a
LEFT JOIN (FROM points WHERE status != 'exceeding') b USING (facility_id)
QUALIFY row_number() OVER (PARTITION BY facility_id, a.sys_loc_code ORDER BY {_SQUARED_DISTANCE_SQL}, b.sys_loc_code) = 1
"""

PLUME_CLUSTERS_SQL = f"""
WITH RECURSIVE points AS (FROM ({_POINTS_SQL}) WHERE status = 'exceeding'),
links AS (
    SELECT facility_id, a.sys_loc_code, b.sys_loc_code AS other
    FROM points a JOIN points b USING (facility_id) WHERE {_SQUARED_DISTANCE_SQL} <= 150 * {_TICKS_PER_FOOT_SQL} * 150 * {_TICKS_PER_FOOT_SQL}
),
reachable AS (
    FROM links
    UNION
    SELECT r.facility_id, r.sys_loc_code, l.other
    FROM reachable r JOIN links l ON l.facility_id = r.facility_id AND l.sys_loc_code = r.other
)
SELECT r.facility_id, r.sys_loc_code, min(other) AS plume_code, count(*) AS plume_size,
       max(peak_ratio) AS plume_peak_ratio
FROM reachable r JOIN points p ON p.facility_id = r.facility_id AND p.sys_loc_code = r.other
GROUP BY ALL
"""

EXCEEDING_DEPTH_ZONES_SQL = f"""
WITH intervals AS (
    SELECT sample_id, facility_id, sys_loc_code, depth_unit, least(start_depth, end_depth) AS top,
           greatest(start_depth, end_depth) AS bottom, bool_or(exceeds) AS exceeds
    FROM ({screened_rows_sql("SOILS", "SOIL-2019", "ug/kg")})
    WHERE sys_loc_code IS NOT NULL AND coalesce(start_depth, end_depth) IS NOT NULL GROUP BY ALL
),
borings AS (SELECT *, dense_rank() OVER (ORDER BY facility_id, sys_loc_code, depth_unit) AS boring FROM intervals),
zone_tops AS (
    SELECT boring, top FROM borings a WHERE exceeds AND NOT EXISTS (
        FROM borings b WHERE b.boring = a.boring AND b.exceeds AND b.top < a.top AND b.bottom >= a.top)
),
zones AS (
    SELECT boring, facility_id, sys_loc_code, depth_unit, top_depth, max(bottom) AS bottom_depth,
           count(*) AS sample_count
    FROM (
        SELECT *, (SELECT max(z.top) FROM zone_tops z WHERE z.boring = a.boring AND z.top <= a.top) AS top_depth
        FROM borings a WHERE exceeds
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (boring),
       (SELECT min(top) FROM borings b WHERE b.boring = z.boring AND NOT exceeds AND top >= bottom_depth) AS bounded_at
FROM zones z
"""

CONCENTRATION_GRID_SQL = f"""
SELECT facility_id, node_x, node_y, count(*) AS point_count,
       coalesce(avg(ratio) FILTER (square = 0), sum(ratio / square) / sum(1 / square)) AS estimated_ratio
FROM (
    SELECT *, coalesce(peak_ratio, 0) AS ratio,
           (node_x * {_TICKS_PER_FOOT_SQL} - x) * (node_x * {_TICKS_PER_FOOT_SQL} - x) + (node_y * {_TICKS_PER_FOOT_SQL} - y) * (node_y * {_TICKS_PER_FOOT_SQL} - y) AS square
    FROM (
        SELECT *, (round(x_coord / 100)::BIGINT + i) * 100 AS node_x, (round(y_coord / 100)::BIGINT + j) * 100 AS node_y
        FROM ({_POINTS_SQL}), range(-4, 5) across(i), range(-4, 5) along(j)
    )
)
WHERE square <= 250 * {_TICKS_PER_FOOT_SQL} * 250 * {_TICKS_PER_FOOT_SQL}
GROUP BY ALL
"""

LABEL_OVERLAPS_SQL = f"""
WITH boxes AS (
    SELECT facility_id, task_code, sys_loc_code, x, y, 15 * sum(line_count + 1)::INT AS height
    FROM ({EXPORT_MAP_CALLOUTS_SQL}) JOIN ({_coordinates_sql("PLANE-FT")}) USING (facility_id, sys_loc_code) GROUP BY ALL
)
SELECT facility_id, task_code, loc_a, loc_b, shared_width::DOUBLE * shared_height::DOUBLE AS overlap_area
FROM (
    SELECT facility_id, task_code, a.sys_loc_code AS loc_a, b.sys_loc_code AS loc_b,
           least(a.x, b.x) + 240 - greatest(a.x, b.x) AS shared_width,
           least(a.y + a.height, b.y + b.height) - greatest(a.y, b.y) AS shared_height
    FROM boxes a JOIN boxes b USING (facility_id, task_code)
)
WHERE loc_a < loc_b AND shared_width > 0 AND shared_height > 0
"""

LEGACY_COORDINATE_FIT_SQL = f"""
WITH points AS (
    SELECT facility_id, sys_loc_code, p.x IS NOT NULL AS is_control,
           l.x::DOUBLE AS u, l.y::DOUBLE AS v, p.x::DOUBLE AS x, p.y::DOUBLE AS y
    FROM ({_coordinates_sql("LEGACY-FT")}) l LEFT JOIN ({_coordinates_sql("PLANE-FT")}) p USING (facility_id, sys_loc_code)
),
centred AS (
    SELECT *, count(x) OVER site AS control_count, count(DISTINCT (u, v)) FILTER (is_control) OVER site AS spots,
           u - avg(u) FILTER (is_control) OVER site AS du, v - avg(v) FILTER (is_control) OVER site AS dv,
           avg(x) OVER site AS mx, avg(y) OVER site AS my
    FROM points WINDOW site AS (PARTITION BY facility_id)
),
fits AS (
    SELECT facility_id, sum(du * (x - mx) + dv * (y - my)) / sum(du * du + dv * dv) AS a,
           sum(du * (y - my) - dv * (x - mx)) / sum(du * du + dv * dv) AS b
    FROM centred WHERE is_control AND control_count >= 3 AND spots > 1 GROUP BY facility_id
)
SELECT facility_id, sys_loc_code, is_control, control_count, mx + a * du - b * dv AS fitted_x,
       my + b * du + a * dv AS fitted_y
FROM centred LEFT JOIN fits USING (facility_id)
"""
