"""Reference SQL (DuckDB dialect) for checking the Spark jobs on small tables.

The statements read views named after the tables (``trips``, ``study_areas``,
``zones``, ``query_windows``).  They are written independently of the Spark
operators: neighbourhood sums and weights come from a band join of the cube to
itself rather than from sending counts to neighbours.  Double literals carry an
exponent (``0.01e0``) because a plain decimal literal is not a double in SQL.
"""

# Parsed pickups: the parsing rules of hotcube.functions.parsing.
PARSED_PICKUPS_SQL = r"""
parsed AS (
  SELECT
    CASE WHEN regexp_full_match(tpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(trim(pickup_longitude, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(pickup_longitude, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(trim(pickup_latitude, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(pickup_latitude, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS lat
  FROM trips
),
points AS (
  SELECT lon, lat, CAST(day(ts) AS INTEGER) AS t FROM parsed
  WHERE ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
)"""

# Points in the default envelope with their cells, and the counts per cell and day.
GRID_CELLS_SQL = r"""
env AS (
  SELECT * FROM points WHERE lon BETWEEN -74.25e0 AND -73.7e0 AND lat BETWEEN 40.5e0 AND 40.9e0
),
cells AS (
  SELECT lon, lat, t,
         CAST(least(floor((lon - -74.25e0) / 0.01e0), 54) AS INTEGER) AS cx,
         CAST(least(floor((lat - 40.5e0) / 0.01e0), 39) AS INTEGER) AS cy
  FROM env
),
counts AS (
  SELECT cx, cy, t, CAST(count(*) AS BIGINT) AS n FROM cells GROUP BY cx, cy, t
)"""

# Moments over the default cube of 68,200 cells.
MOMENTS_SQL = r"""
moments AS (
  SELECT CAST(68200 AS BIGINT) AS cells,
         CAST(coalesce(sum(n), 0) AS BIGINT) AS total,
         CAST(coalesce(sum(n * n), 0) AS BIGINT) AS total_sq,
         CAST(coalesce(sum(n), 0) AS DOUBLE) / 68200 AS m,
         sqrt(greatest(CAST(coalesce(sum(n * n), 0) AS DOUBLE) / 68200
                       - (CAST(coalesce(sum(n), 0) AS DOUBLE) / 68200) * (CAST(coalesce(sum(n), 0) AS DOUBLE) / 68200), 0)) AS sd
  FROM counts
)"""

# Every cube cell with its neighbourhood sum s and weight w, by brute force.
DENSE_SQL = r"""
cube AS (
  SELECT CAST(x AS INTEGER) AS cx, CAST(y AS INTEGER) AS cy, CAST(d AS INTEGER) AS t
  FROM range(55) r1(x), range(40) r2(y), range(1, 32) r3(d)
),
filled AS (
  SELECT c.cx, c.cy, c.t, coalesce(k.n, 0) AS n FROM cube c LEFT JOIN counts k USING (cx, cy, t)
),
offsets AS (
  SELECT CAST(dx AS INTEGER) AS dx, CAST(dy AS INTEGER) AS dy, CAST(dt AS INTEGER) AS dt
  FROM range(-1, 2) r1(dx), range(-1, 2) r2(dy), range(-1, 2) r3(dt)
),
hood AS (
  SELECT a.cx, a.cy, a.t, CAST(sum(b.n) AS BIGINT) AS s, CAST(count(*) AS BIGINT) AS w
  FROM cube a CROSS JOIN offsets o
  JOIN filled b ON b.cx = a.cx + o.dx AND b.cy = a.cy + o.dy AND b.t = a.t + o.dt
  GROUP BY a.cx, a.cy, a.t
),
scores AS (
  SELECT h.cx, h.cy, h.t, h.s, h.w,
         CASE WHEN m.sd > 0 THEN (h.s - m.m * h.w) / (m.sd * sqrt(CAST(68200 * h.w - h.w * h.w AS DOUBLE) / 68199)) END AS z
  FROM hood h, moments m
)"""

PREFIX = "WITH " + ",".join([PARSED_PICKUPS_SQL, GRID_CELLS_SQL, MOMENTS_SQL, DENSE_SQL])


def _top(where: str, order: str, k: int = 50) -> str:
    return f"""{PREFIX}
SELECT CAST(row_number() OVER (ORDER BY {order}) - 1 AS INTEGER) AS rank,
       cy * 0.01e0 + 40.5e0 AS lat, cx * 0.01e0 + -74.25e0 AS lon, t - 1 AS time_step, z
FROM scores WHERE z IS NOT NULL {where}
ORDER BY {order} LIMIT {k}"""


CELL_COUNTS_SQL = f"{PREFIX} SELECT cx, cy, t, n FROM counts"
RANGE_COUNT_SQL = f"{PREFIX} SELECT CAST(count(*) AS BIGINT) AS points FROM env"
ENVELOPE_FILTER_SQL = f"{PREFIX} SELECT lon, lat, t FROM env"
PARSE_POINTS_SQL = f"{PREFIX} SELECT lon, lat, t FROM points"
ASSIGN_CELL_SQL = f"{PREFIX} SELECT lon, lat, t, cx, cy FROM cells"
TIME_SLICE_SQL = f"{PREFIX} SELECT lon, lat, t FROM env WHERE t = 15"
GLOBAL_MOMENTS_SQL = f"{PREFIX} SELECT cells, total, total_sq, m, sd FROM moments"
DENSE_SCORES_SQL = f"{PREFIX} SELECT cx, cy, t, s, w, z FROM scores"
GI_STAR_SQL = f"{PREFIX} SELECT cx, cy, t, s, w, z FROM scores WHERE s > 0"
NEIGHBOURHOOD_SUM_SQL = f"{PREFIX} SELECT cx, cy, t, s FROM scores WHERE s > 0"
CANDIDATE_CELLS_SQL = f"{PREFIX} SELECT cx, cy, t FROM scores WHERE s > 0"
CANDIDATE_COUNT_SQL = f"{PREFIX} SELECT CAST(count(*) AS BIGINT) AS candidates FROM scores WHERE s > 0"
ZERO_FILL_COUNTS_SQL = f"{PREFIX} SELECT cx, cy, t, CAST(n AS BIGINT) AS n FROM filled"
HOTSPOTS_SPARSE_SQL = _top("AND s > 0", "z DESC, cx, cy, t")
HOTSPOTS_DENSE_SQL = _top("", "z DESC, cx, cy, t")
COLDSPOTS_DENSE_SQL = _top("", "z ASC, cx, cy, t")
TOP_K_SQL = f"{PREFIX} SELECT cx, cy, t, z FROM scores WHERE s > 0 AND z IS NOT NULL ORDER BY z DESC, cx, cy, t LIMIT 50"
RANK_CELLS_SQL = f"""{PREFIX} SELECT CAST(row_number() OVER (ORDER BY z DESC, cx, cy, t) - 1 AS INTEGER) AS rank, cx, cy, t, z
FROM scores WHERE s > 0 AND z IS NOT NULL ORDER BY z DESC, cx, cy, t LIMIT 50"""
SORT_SCORES_SQL = f"""{PREFIX} SELECT CAST(row_number() OVER (ORDER BY z DESC, cx, cy, t) - 1 AS BIGINT) AS position, cx, cy, t, z
FROM scores WHERE s > 0 AND z IS NOT NULL"""
SIGNIFICANT_CELLS_SQL = f"{PREFIX} SELECT cx, cy, t, z FROM scores WHERE z >= 1.96e0"
PERSISTENT_HOTSPOTS_SQL = f"""{PREFIX} SELECT cx, cy, CAST(count(*) FILTER (WHERE z >= 1.96e0) AS BIGINT) AS hot_days, max(z) AS max_z
FROM scores GROUP BY cx, cy HAVING count(*) FILTER (WHERE z >= 1.96e0) >= 7"""
CELL_ORIGIN_SQL = f"""{PREFIX} SELECT cx, cy, t, cx * 0.01e0 + -74.25e0 AS lon, cy * 0.01e0 + 40.5e0 AS lat, t - 1 AS time_step FROM counts"""
DAILY_POINT_COUNTS_SQL = f"""{PREFIX} SELECT CAST(d.t AS INTEGER) AS t, CAST(count(e.t) AS BIGINT) AS points
FROM range(1, 32) d(t) LEFT JOIN env e ON e.t = d.t GROUP BY d.t"""
CELL_NEIGHBOURS_SQL = f"""{PREFIX} SELECT k.cx, k.cy, k.t, c.cx AS ncx, c.cy AS ncy, c.t AS nt
FROM counts k CROSS JOIN offsets o JOIN cube c ON c.cx = k.cx + o.dx AND c.cy = k.cy + o.dy AND c.t = k.t + o.dt"""
SPACE_TIME_CUBE_SQL = f"{PREFIX} SELECT cx, cy, t FROM cube"
NEIGHBOUR_WEIGHT_SQL = f"{PREFIX} SELECT cx, cy, t, w FROM scores"
GRID_CELLS_LIST_SQL = "SELECT CAST(x AS INTEGER) AS cx, CAST(y AS INTEGER) AS cy FROM range(55) r1(x), range(40) r2(y)"
GRID_POLYGONS_SQL = """
WITH g AS (SELECT CAST(x AS INTEGER) AS cx, CAST(y AS INTEGER) AS cy FROM range(55) r1(x), range(40) r2(y)),
r AS (SELECT cx, cy, -74.25e0 + 0.01e0 * cx AS x1, 40.5e0 + 0.01e0 * cy AS y1,
             -74.25e0 + 0.01e0 * (cx + 1) AS x2, 40.5e0 + 0.01e0 * (cy + 1) AS y2 FROM g)
SELECT cx, cy, x1, y1, x2, y2,
       [{'x': x1, 'y': y1}, {'x': x1, 'y': y2}, {'x': x2, 'y': y2}, {'x': x2, 'y': y1}, {'x': x1, 'y': y1}] AS ring
FROM r"""

# Spatial join: points of each day in each closed grid rectangle.
RECT_COUNTS_SQL = f"""{PREFIX},
rects AS (SELECT cx, cy, -74.25e0 + 0.01e0 * cx AS x1, 40.5e0 + 0.01e0 * cy AS y1,
                 -74.25e0 + 0.01e0 * (cx + 1) AS x2, 40.5e0 + 0.01e0 * (cy + 1) AS y2
          FROM (SELECT DISTINCT cx, cy FROM cube)),
rect_counts AS (
  SELECT r.cx, r.cy, p.t, CAST(count(*) AS BIGINT) AS n
  FROM points p JOIN rects r ON p.lon BETWEEN r.x1 AND r.x2 AND p.lat BETWEEN r.y1 AND r.y2
  WHERE p.t BETWEEN 1 AND 31
  GROUP BY r.cx, r.cy, p.t
)"""
POINT_IN_RECT_COUNT_SQL = f"{RECT_COUNTS_SQL} SELECT cx, cy, t, n FROM rect_counts"
DAILY_JOIN_TOTALS_SQL = f"""{RECT_COUNTS_SQL} SELECT t, CAST(count(*) AS BIGINT) AS cells, CAST(sum(n) AS BIGINT) AS matches
FROM rect_counts GROUP BY ROLLUP (t)"""
CUMULATIVE_CELLS_SQL = f"""{RECT_COUNTS_SQL}, per AS (SELECT t, count(*) AS cells FROM rect_counts GROUP BY t)
SELECT CAST(d.t AS INTEGER) AS t, CAST(coalesce(p.cells, 0) AS BIGINT) AS cells,
       CAST(sum(coalesce(p.cells, 0)) OVER (ORDER BY d.t) AS BIGINT) AS running
FROM range(1, 32) d(t) LEFT JOIN per p ON p.t = d.t"""

# Zones: parsed pickups (no envelope filter) per zone and day, closed rectangles.
ZONE_COUNTS_SQL = f"""WITH {PARSED_PICKUPS_SQL},
zone_counts AS (
  SELECT z.zone_id, p.t, CAST(count(*) AS BIGINT) AS n
  FROM points p JOIN zones z ON p.lon BETWEEN z.x1 AND z.x2 AND p.lat BETWEEN z.y1 AND z.y2
  GROUP BY z.zone_id, p.t
)"""
ZONE_POINT_COUNTS_SQL = f"{ZONE_COUNTS_SQL} SELECT zone_id, t, n FROM zone_counts"
ZONE_DAILY_TOP_SQL = f"""{ZONE_COUNTS_SQL},
ranked AS (SELECT t, CAST(row_number() OVER (PARTITION BY t ORDER BY n DESC, zone_id) AS INTEGER) AS rank, zone_id, n FROM zone_counts)
SELECT r.t, r.rank, r.zone_id, trim(z.zone_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS zone_name, r.n
FROM ranked r JOIN zones z USING (zone_id) WHERE r.rank <= 5"""
ZONE_HOTSPOTS_SQL = f"""{ZONE_COUNTS_SQL},
every AS (
  SELECT z.*, CAST(d.t AS INTEGER) AS t, coalesce(c.n, 0) AS n
  FROM zones z CROSS JOIN range(1, 32) d(t) LEFT JOIN zone_counts c ON c.zone_id = z.zone_id AND c.t = d.t
),
moments AS (SELECT count(*) AS cells, sum(n) / count(*) AS m, sqrt(greatest(sum(n * n) / count(*) - (sum(n) / count(*)) * (sum(n) / count(*)), 0)) AS sd FROM every),
touching AS (
  SELECT a.zone_id, b.zone_id AS neighbour FROM zones a JOIN zones b ON a.x1 <= b.x2 AND b.x1 <= a.x2 AND a.y1 <= b.y2 AND b.y1 <= a.y2
),
sums AS (
  SELECT p.zone_id, CAST(d.t AS INTEGER) AS t, CAST(sum(e.n) AS BIGINT) AS s, count(*) AS w
  FROM touching p JOIN every e ON e.zone_id = p.neighbour JOIN range(1, 32) d(t) ON abs(d.t - e.t) <= 1 GROUP BY p.zone_id, d.t
),
scores AS (
  SELECT e.*, s, w, CASE WHEN sd > 0 THEN (s - m * w) / (sd * sqrt((cells * w - w * w) / (cells - 1))) END AS z
  FROM every e JOIN sums USING (zone_id, t) CROSS JOIN moments
)
SELECT CASE WHEN z IS NOT NULL THEN CAST(row_number() OVER (ORDER BY z DESC NULLS LAST, zone_id, t) - 1 AS INTEGER) END AS rank, zone_id,
       trim(zone_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS zone_name, t, n, s, w, z
FROM scores"""
WINDOW_RANGE_COUNTS_SQL = f"""WITH {PARSED_PICKUPS_SQL},
matched AS (
  SELECT w.window_id, count(*) AS points
  FROM query_windows w JOIN points p
    ON p.lon BETWEEN w.x1 AND w.x2 AND p.lat BETWEEN w.y1 AND w.y2 AND (w.day IS NULL OR p.t = w.day)
  GROUP BY w.window_id
)
SELECT w.window_id, CAST(coalesce(m.points, 0) AS BIGINT) AS points
FROM query_windows w LEFT JOIN matched m USING (window_id)"""
WINDOW_RANGE_COUNTS_LARGE_SQL = WINDOW_RANGE_COUNTS_SQL.replace("query_windows", "wide_windows")


def _parsed(time_col: str, lon_col: str, lat_col: str, step_sql: str) -> str:
    """Parsed points with a custom step expression over ``ts``."""
    blanks = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
    dec = "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'"
    return f"""
parsed AS (
  SELECT
    CASE WHEN regexp_full_match({time_col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime({time_col}, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(trim({lon_col}, {blanks}), {dec}) THEN TRY_CAST(trim({lon_col}, {blanks}) AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(trim({lat_col}, {blanks}), {dec}) THEN TRY_CAST(trim({lat_col}, {blanks}) AS DOUBLE) END AS lat
  FROM trips
),
points AS (
  SELECT lon, lat, CAST({step_sql} AS INTEGER) AS t FROM parsed
  WHERE ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
)"""


def _sparse_top(size: str = "0.01e0", nx: int = 55, ny: int = 40, steps: int = 31, step_sql: str = "day(ts)",
                fields: tuple[str, str, str] = ("tpep_pickup_datetime", "pickup_longitude", "pickup_latitude"), k: int = 50) -> str:
    """Sparse Gi* top k on the default envelope: candidates gathered from the 27 offsets of occupied cells."""
    n_cells = nx * ny * steps
    return f"""WITH {_parsed(*fields, step_sql)},
cells AS (
  SELECT CAST(least(floor((lon - -74.25e0) / {size}), {nx - 1}) AS INTEGER) AS cx,
         CAST(least(floor((lat - 40.5e0) / {size}), {ny - 1}) AS INTEGER) AS cy, t
  FROM points WHERE lon BETWEEN -74.25e0 AND -73.7e0 AND lat BETWEEN 40.5e0 AND 40.9e0 AND t BETWEEN 1 AND {steps}
),
counts AS (SELECT cx, cy, t, CAST(count(*) AS BIGINT) AS n FROM cells GROUP BY cx, cy, t),
moments AS (
  SELECT CAST(sum(n) AS DOUBLE) / {n_cells} AS m,
         sqrt(greatest(CAST(sum(n * n) AS DOUBLE) / {n_cells} - (CAST(sum(n) AS DOUBLE) / {n_cells}) * (CAST(sum(n) AS DOUBLE) / {n_cells}), 0)) AS sd
  FROM counts
),
offsets AS (
  SELECT CAST(dx AS INTEGER) AS dx, CAST(dy AS INTEGER) AS dy, CAST(dt AS INTEGER) AS dt
  FROM range(-1, 2) r1(dx), range(-1, 2) r2(dy), range(-1, 2) r3(dt)
),
cand AS (
  SELECT DISTINCT k.cx + o.dx AS cx, k.cy + o.dy AS cy, k.t + o.dt AS t FROM counts k, offsets o
  WHERE k.cx + o.dx BETWEEN 0 AND {nx - 1} AND k.cy + o.dy BETWEEN 0 AND {ny - 1} AND k.t + o.dt BETWEEN 1 AND {steps}
),
hood AS (
  SELECT c.cx, c.cy, c.t, CAST(sum(coalesce(k.n, 0)) AS BIGINT) AS s, CAST(count(*) AS BIGINT) AS w
  FROM cand c CROSS JOIN offsets o
  LEFT JOIN counts k ON k.cx = c.cx + o.dx AND k.cy = c.cy + o.dy AND k.t = c.t + o.dt
  WHERE c.cx + o.dx BETWEEN 0 AND {nx - 1} AND c.cy + o.dy BETWEEN 0 AND {ny - 1} AND c.t + o.dt BETWEEN 1 AND {steps}
  GROUP BY c.cx, c.cy, c.t
),
scores AS (
  SELECT h.cx, h.cy, h.t,
         CASE WHEN m.sd > 0 THEN (h.s - m.m * h.w) / (m.sd * sqrt(CAST(CAST({n_cells} AS BIGINT) * h.w - h.w * h.w AS DOUBLE) / {n_cells - 1})) END AS z
  FROM hood h, moments m
)
SELECT CAST(row_number() OVER (ORDER BY z DESC, cx, cy, t) - 1 AS INTEGER) AS rank,
       cy * {size} + 40.5e0 AS lat, cx * {size} + -74.25e0 AS lon, t - 1 AS time_step, z
FROM scores WHERE z IS NOT NULL ORDER BY z DESC, cx, cy, t LIMIT {k}"""


HOTSPOTS_BY_WEEKDAY_SQL = _sparse_top(steps=7, step_sql="isodow(ts)")
HOTSPOTS_HOURLY_SQL = _sparse_top(steps=744, step_sql="(day(ts) - 1) * 24 + hour(ts) + 1")
HOTSPOTS_BY_DATE_SQL = _sparse_top(step_sql="date_diff('day', DATE '2015-01-01', CAST(ts AS DATE)) + 1")
HOTSPOTS_DROPOFF_SQL = _sparse_top(fields=("tpep_dropoff_datetime", "dropoff_longitude", "dropoff_latitude"))
HOTSPOTS_FINE_GRID_SQL = _sparse_top(size="0.0002e0", nx=2750, ny=2000)

# Sparse top 50 for every study area, each with its own envelope, side and steps.
HOTSPOTS_BY_STUDY_AREA_SQL = f"""WITH {PARSED_PICKUPS_SQL},
areas AS (
  SELECT area_id, x0, x1, y0, y1, cell_size AS size, steps,
         CAST(greatest(ceil((x1 - x0) / cell_size), 1) AS INTEGER) AS nx,
         CAST(greatest(ceil((y1 - y0) / cell_size), 1) AS INTEGER) AS ny
  FROM study_areas
),
cells AS (
  SELECT a.area_id, CAST(least(floor((p.lon - a.x0) / a.size), a.nx - 1) AS INTEGER) AS cx,
         CAST(least(floor((p.lat - a.y0) / a.size), a.ny - 1) AS INTEGER) AS cy, p.t
  FROM points p JOIN areas a ON p.lon BETWEEN a.x0 AND a.x1 AND p.lat BETWEEN a.y0 AND a.y1 AND p.t <= a.steps
),
counts AS (SELECT area_id, cx, cy, t, CAST(count(*) AS BIGINT) AS n FROM cells GROUP BY ALL),
moments AS (
  SELECT k.area_id, CAST(a.nx AS BIGINT) * a.ny * a.steps AS big_n,
         CAST(sum(k.n) AS DOUBLE) / (CAST(a.nx AS BIGINT) * a.ny * a.steps) AS m,
         CAST(sum(k.n * k.n) AS DOUBLE) / (CAST(a.nx AS BIGINT) * a.ny * a.steps) AS m2
  FROM counts k JOIN areas a USING (area_id) GROUP BY k.area_id, a.nx, a.ny, a.steps
),
offsets AS (
  SELECT CAST(dx AS INTEGER) AS dx, CAST(dy AS INTEGER) AS dy, CAST(dt AS INTEGER) AS dt
  FROM range(-1, 2) r1(dx), range(-1, 2) r2(dy), range(-1, 2) r3(dt)
),
cand AS (
  SELECT DISTINCT k.area_id, k.cx + o.dx AS cx, k.cy + o.dy AS cy, k.t + o.dt AS t
  FROM counts k JOIN areas a USING (area_id), offsets o
  WHERE k.cx + o.dx BETWEEN 0 AND a.nx - 1 AND k.cy + o.dy BETWEEN 0 AND a.ny - 1 AND k.t + o.dt BETWEEN 1 AND a.steps
),
hood AS (
  SELECT c.area_id, c.cx, c.cy, c.t, CAST(sum(coalesce(k.n, 0)) AS BIGINT) AS s, CAST(count(*) AS BIGINT) AS w
  FROM cand c JOIN areas a USING (area_id) CROSS JOIN offsets o
  LEFT JOIN counts k ON k.area_id = c.area_id AND k.cx = c.cx + o.dx AND k.cy = c.cy + o.dy AND k.t = c.t + o.dt
  WHERE c.cx + o.dx BETWEEN 0 AND a.nx - 1 AND c.cy + o.dy BETWEEN 0 AND a.ny - 1 AND c.t + o.dt BETWEEN 1 AND a.steps
  GROUP BY c.area_id, c.cx, c.cy, c.t
),
scores AS (
  SELECT h.area_id, h.cx, h.cy, h.t,
         CASE WHEN sqrt(greatest(m.m2 - m.m * m.m, 0)) > 0
              THEN (h.s - m.m * h.w) / (sqrt(greatest(m.m2 - m.m * m.m, 0)) * sqrt(CAST(m.big_n * h.w - h.w * h.w AS DOUBLE) / (m.big_n - 1))) END AS z
  FROM hood h JOIN moments m USING (area_id)
),
ranked AS (
  SELECT area_id, cx, cy, t, z, CAST(row_number() OVER (PARTITION BY area_id ORDER BY z DESC, cx, cy, t) - 1 AS INTEGER) AS rank
  FROM scores WHERE z IS NOT NULL
)
SELECT r.area_id, r.rank, r.cy * a.size + a.y0 AS lat, r.cx * a.size + a.x0 AS lon, r.t - 1 AS time_step, r.z
FROM ranked r JOIN areas a USING (area_id) WHERE r.rank < 50"""

# As-of-day reports: for each day d, the sparse top 10 over steps 1..d with T = d.
DAILY_HOTSPOT_REPORTS_SQL = f"""WITH {PARSED_PICKUPS_SQL}, {GRID_CELLS_SQL},
days AS (SELECT CAST(d AS INTEGER) AS d FROM range(1, 32) r(d)),
dcounts AS (SELECT d.d, k.cx, k.cy, k.t, k.n FROM days d JOIN counts k ON k.t <= d.d),
moments AS (
  SELECT d.d, CAST(2200 * d.d AS BIGINT) AS big_n,
         CAST(coalesce(sum(k.n), 0) AS DOUBLE) / (2200 * d.d) AS m,
         CAST(coalesce(sum(k.n * k.n), 0) AS DOUBLE) / (2200 * d.d) AS m2
  FROM days d LEFT JOIN dcounts k ON k.d = d.d GROUP BY d.d
),
offsets AS (
  SELECT CAST(dx AS INTEGER) AS dx, CAST(dy AS INTEGER) AS dy, CAST(dt AS INTEGER) AS dt
  FROM range(-1, 2) r1(dx), range(-1, 2) r2(dy), range(-1, 2) r3(dt)
),
cand AS (
  SELECT DISTINCT k.d, k.cx + o.dx AS cx, k.cy + o.dy AS cy, k.t + o.dt AS t FROM dcounts k, offsets o
  WHERE k.cx + o.dx BETWEEN 0 AND 54 AND k.cy + o.dy BETWEEN 0 AND 39 AND k.t + o.dt BETWEEN 1 AND k.d
),
hood AS (
  SELECT c.d, c.cx, c.cy, c.t, CAST(sum(coalesce(k.n, 0)) AS BIGINT) AS s, CAST(count(*) AS BIGINT) AS w
  FROM cand c CROSS JOIN offsets o
  LEFT JOIN dcounts k ON k.d = c.d AND k.cx = c.cx + o.dx AND k.cy = c.cy + o.dy AND k.t = c.t + o.dt
  WHERE c.cx + o.dx BETWEEN 0 AND 54 AND c.cy + o.dy BETWEEN 0 AND 39 AND c.t + o.dt BETWEEN 1 AND c.d
  GROUP BY c.d, c.cx, c.cy, c.t
),
scores AS (
  SELECT h.d, h.cx, h.cy, h.t,
         CASE WHEN sqrt(greatest(m.m2 - m.m * m.m, 0)) > 0
              THEN (h.s - m.m * h.w) / (sqrt(greatest(m.m2 - m.m * m.m, 0)) * sqrt(CAST(m.big_n * h.w - h.w * h.w AS DOUBLE) / (m.big_n - 1))) END AS z
  FROM hood h JOIN moments m USING (d)
),
ranked AS (
  SELECT d, cx, cy, t, z, CAST(row_number() OVER (PARTITION BY d ORDER BY z DESC, cx, cy, t) - 1 AS INTEGER) AS rank
  FROM scores WHERE z IS NOT NULL
)
SELECT d AS as_of, rank, cy * 0.01e0 + 40.5e0 AS lat, cx * 0.01e0 + -74.25e0 AS lon, t - 1 AS time_step, z
FROM ranked WHERE rank < 10"""

# Mann-Kendall S and rising steps of each occupied planar cell's daily Gi* series.
EMERGING_HOTSPOT_TREND_SQL = f"""{PREFIX},
occupied AS (SELECT DISTINCT cx, cy FROM counts),
series AS (SELECT s.cx, s.cy, s.t, s.z FROM scores s JOIN occupied USING (cx, cy) WHERE s.z IS NOT NULL),
pairs AS (
  SELECT a.cx, a.cy, sum(sign(b.z - a.z)) AS mk
  FROM series a JOIN series b ON a.cx = b.cx AND a.cy = b.cy AND a.t < b.t GROUP BY a.cx, a.cy
),
rises AS (
  SELECT a.cx, a.cy, count(*) FILTER (WHERE b.z > a.z) AS rising
  FROM series a JOIN series b ON a.cx = b.cx AND a.cy = b.cy AND b.t = a.t + 1 GROUP BY a.cx, a.cy
)
SELECT o.cx, o.cy, CAST(coalesce(p.mk, 0) AS BIGINT) AS mk_s, CAST(coalesce(r.rising, 0) AS BIGINT) AS rising_days
FROM occupied o JOIN pairs p USING (cx, cy) LEFT JOIN rises r USING (cx, cy)"""

CELL_DAILY_SERIES_SQL = f"""{PREFIX},
occupied AS (SELECT DISTINCT cx, cy FROM counts)
SELECT o.cx, o.cy, list(CAST(f.n AS BIGINT) ORDER BY f.t) AS counts, CAST(sum(f.n) AS BIGINT) AS total
FROM occupied o JOIN filled f USING (cx, cy) GROUP BY o.cx, o.cy"""

HOTSPOTS_SPARSE_TUPLES_SQL = f"""SELECT rank, lon, lat, time_step, z FROM ({HOTSPOTS_SPARSE_SQL})"""
FULL_RANKING_SQL = f"""{PREFIX} SELECT CAST(row_number() OVER (ORDER BY z DESC, cx, cy, t) - 1 AS BIGINT) AS position,
  cx * 0.01e0 + -74.25e0 AS lon, cy * 0.01e0 + 40.5e0 AS lat, t - 1 AS time_step, z
FROM scores WHERE s > 0 AND z IS NOT NULL"""
TRIP_PARSE_AUDIT_SQL = f"""WITH {PARSED_PICKUPS_SQL},
outcomes AS (
  SELECT CASE WHEN ts IS NULL THEN 'bad_pickup_time' WHEN lon IS NULL THEN 'bad_pickup_longitude'
              WHEN lat IS NULL THEN 'bad_pickup_latitude'
              WHEN lon BETWEEN -74.25e0 AND -73.7e0 AND lat BETWEEN 40.5e0 AND 40.9e0 THEN 'in_envelope'
              ELSE 'outside_envelope' END AS outcome
  FROM parsed
),
listed AS (SELECT * FROM (VALUES ('bad_pickup_time'), ('bad_pickup_longitude'), ('bad_pickup_latitude'), ('in_envelope'), ('outside_envelope')) v(outcome))
SELECT l.outcome, CAST(count(o.outcome) AS BIGINT) AS rows FROM listed l LEFT JOIN outcomes o USING (outcome) GROUP BY l.outcome"""
TRIP_QUARANTINE_SQL = r"""
SELECT * EXCLUDE (ts, lon, lat) FROM (
  SELECT *,
    CASE WHEN ts IS NULL THEN 'bad_pickup_time' WHEN lon IS NULL THEN 'bad_pickup_longitude'
         WHEN lat IS NULL THEN 'bad_pickup_latitude' END AS reason
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(tpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS ts,
      CASE WHEN regexp_full_match(trim(pickup_longitude, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(trim(pickup_longitude, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS lon,
      CASE WHEN regexp_full_match(trim(pickup_latitude, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(trim(pickup_latitude, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS lat
    FROM trips
  )
) WHERE reason IS NOT NULL"""
DUPLICATE_TRIPS_SQL = """SELECT *, CAST(count(*) AS BIGINT) AS copies FROM trips GROUP BY ALL HAVING count(*) > 1"""
PROJECT_TRIPS_SQL = "SELECT tpep_pickup_datetime, pickup_longitude, pickup_latitude FROM trips"
MAKE_POINTS_SQL = f"{PREFIX} SELECT t, {{'x': lon, 'y': lat}} AS point FROM points"
SPATIAL_RANGE_QUERY_SQL = f"{PREFIX} SELECT t, {{'x': lon, 'y': lat}} AS point FROM env"
TRIP_INGEST_SQL = f"""WITH {PARSED_PICKUPS_SQL}
SELECT ts AS pickup_ts, lon AS pickup_longitude, lat AS pickup_latitude, CAST(day(ts) AS INTEGER) AS day
FROM parsed WHERE ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL"""


def _decimal(column: str) -> str:
    """A position column as a double, null where its text is no decimal."""
    text = f"trim({column}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST({text} AS DOUBLE) END"


# Trips between zones: both ends of a trip must be readable, its times need not be.
ZONE_FLOWS_SQL = f"""WITH runs AS (
  SELECT row_number() OVER () AS trip, {_decimal("pickup_longitude")} AS lon, {_decimal("pickup_latitude")} AS lat,
         {_decimal("dropoff_longitude")} AS to_lon, {_decimal("dropoff_latitude")} AS to_lat
  FROM trips
),
starts AS (SELECT trip, zone_id AS from_zone FROM runs JOIN zones ON lon BETWEEN x1 AND x2 AND lat BETWEEN y1 AND y2),
ends AS (SELECT trip, zone_id AS to_zone FROM runs JOIN zones ON to_lon BETWEEN x1 AND x2 AND to_lat BETWEEN y1 AND y2)
SELECT from_zone, to_zone, CAST(count(*) AS BIGINT) AS trips FROM starts JOIN ends USING (trip) GROUP BY from_zone, to_zone"""

# Planar cells of the default grid with the cells around them.
PLANAR_SQL = f"""WITH {PARSED_PICKUPS_SQL}, {GRID_CELLS_SQL},
planar AS (SELECT CAST(x.i AS INTEGER) AS cx, CAST(y.i AS INTEGER) AS cy FROM range(55) x(i), range(40) y(i))"""
HOTSPOT_BACKTEST_SQL = f"""{PLANAR_SQL},
known AS (
  SELECT d.d, p.cx, p.cy, coalesce(sum(c.n), 0) AS c
  FROM planar p CROSS JOIN range(2, 32) d(d) LEFT JOIN counts c ON c.cx = p.cx AND c.cy = p.cy AND c.t < d.d GROUP BY ALL
),
by_day AS (SELECT d, sum(c) / 2200 AS m, sqrt(greatest(sum(c * c) / 2200 - (sum(c) / 2200) * (sum(c) / 2200), 0)) AS sd FROM known GROUP BY d),
sums AS (
  SELECT a.d, a.cx, a.cy, sum(b.c) AS s, count(*) AS w
  FROM known a JOIN known b ON a.d = b.d AND abs(a.cx - b.cx) <= 1 AND abs(a.cy - b.cy) <= 1 GROUP BY ALL
),
hot AS (
  SELECT d, cx, cy FROM sums JOIN by_day USING (d) WHERE sd > 0
  QUALIFY row_number() OVER (PARTITION BY d ORDER BY (s - m * w) / (sd * sqrt((2200 * w - w * w) / 2199)) DESC, cx, cy) <= 50
),
found AS (
  SELECT d.d, coalesce(sum(c.n), 0) AS points, coalesce(sum(c.n) FILTER (h.cx IS NOT NULL), 0) AS hits
  FROM range(2, 32) d(d) LEFT JOIN counts c ON c.t = d.d LEFT JOIN hot h ON h.d = d.d AND h.cx = c.cx AND h.cy = c.cy GROUP BY d.d
)
SELECT CAST(d AS INTEGER) AS d, CAST(points AS BIGINT) AS points, CAST(hits AS BIGINT) AS hits,
       CASE WHEN points > 0 THEN hits / points END AS hit_rate, CASE WHEN points > 0 THEN hits / points / (50 / 2200) END AS accuracy_index
FROM found"""
AUTOCORRELATION_BY_DISTANCE_SQL = f"""{PLANAR_SQL},
totals AS (SELECT p.cx, p.cy, coalesce(sum(c.n), 0) AS x FROM planar p LEFT JOIN counts c ON c.cx = p.cx AND c.cy = p.cy GROUP BY ALL),
apart AS (SELECT cx, cy, CAST(x - avg(x) OVER () AS DOUBLE) AS d FROM totals),
partners AS (
  SELECT r.r, a.cx, a.cy, count(*) AS k, sum(a.d * b.d) AS joint
  FROM range(1, 11) r(r), apart a, apart b
  WHERE abs(a.cx - b.cx) <= r.r AND abs(a.cy - b.cy) <= r.r AND (a.cx <> b.cx OR a.cy <> b.cy) GROUP BY ALL
),
sums AS (SELECT r, CAST(sum(k) AS DOUBLE) AS w, CAST(sum(k * k) AS DOUBLE) AS k2, sum(joint) AS joint, (SELECT sum(d * d) FROM apart) AS own FROM partners GROUP BY r),
moran AS (SELECT *, CASE WHEN own > 0 THEN 2200 / w * joint / own END AS i FROM sums)
SELECT CAST(r AS INTEGER) AS r, CAST(w AS BIGINT) AS pairs, i AS moran_i,
       (i + 1e0 / 2199) / sqrt((2200e0 * 2200 * 2 * w - 2200 * 4 * k2 + 3 * w * w) / (w * w * (2200e0 * 2200 - 1)) - 1e0 / 2199 / 2199) AS z
FROM moran"""
