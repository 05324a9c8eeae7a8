"""Each job against its reference SQL (DuckDB) on the sf0.01 tables."""

import pytest

from hotcube.plans import jobs, sql
from tests.conftest import duck, normalized

CASES = [
    ("parse_points", sql.PARSE_POINTS_SQL),
    ("envelope_filter", sql.ENVELOPE_FILTER_SQL),
    ("time_slice", sql.TIME_SLICE_SQL),
    ("assign_cell", sql.ASSIGN_CELL_SQL),
    ("cell_origin", sql.CELL_ORIGIN_SQL),
    ("range_count", sql.RANGE_COUNT_SQL),
    ("daily_point_counts", sql.DAILY_POINT_COUNTS_SQL),
    ("grid_cells", sql.GRID_CELLS_LIST_SQL),
    ("grid_polygons", sql.GRID_POLYGONS_SQL),
    ("space_time_cube", sql.SPACE_TIME_CUBE_SQL),
    ("neighbour_weight", sql.NEIGHBOUR_WEIGHT_SQL),
    ("cell_counts", sql.CELL_COUNTS_SQL),
    ("cell_neighbours", sql.CELL_NEIGHBOURS_SQL),
    ("neighbourhood_sum", sql.NEIGHBOURHOOD_SUM_SQL),
    ("candidate_cells", sql.CANDIDATE_CELLS_SQL),
    ("candidate_count", sql.CANDIDATE_COUNT_SQL),
    ("zero_fill_counts", sql.ZERO_FILL_COUNTS_SQL),
    ("union_slices", sql.CELL_COUNTS_SQL),
    ("global_moments", sql.GLOBAL_MOMENTS_SQL),
    ("gi_star", sql.GI_STAR_SQL),
    ("dense_scores", sql.DENSE_SCORES_SQL),
    ("top_k", sql.TOP_K_SQL),
    ("rank_cells", sql.RANK_CELLS_SQL),
    ("sort_scores", sql.SORT_SCORES_SQL),
    ("significant_cells", sql.SIGNIFICANT_CELLS_SQL),
    ("persistent_hotspots", sql.PERSISTENT_HOTSPOTS_SQL),
    ("hotspots_sparse", sql.HOTSPOTS_SPARSE_SQL),
    ("hotspots_dense", sql.HOTSPOTS_DENSE_SQL),
    ("coldspots_dense", sql.COLDSPOTS_DENSE_SQL),
    ("point_in_rect_count", sql.POINT_IN_RECT_COUNT_SQL),
    ("daily_join_totals", sql.DAILY_JOIN_TOTALS_SQL),
    ("cumulative_cells", sql.CUMULATIVE_CELLS_SQL),
    ("zone_point_counts", sql.ZONE_POINT_COUNTS_SQL),
    ("zone_daily_top", sql.ZONE_DAILY_TOP_SQL),
    ("zone_hotspots", sql.ZONE_HOTSPOTS_SQL),
    ("zone_flows", sql.ZONE_FLOWS_SQL),
    ("hotspot_backtest", sql.HOTSPOT_BACKTEST_SQL),
    ("autocorrelation_by_distance", sql.AUTOCORRELATION_BY_DISTANCE_SQL),
    ("window_range_counts", sql.WINDOW_RANGE_COUNTS_SQL),
    ("window_range_counts_large", sql.WINDOW_RANGE_COUNTS_LARGE_SQL),
    ("sink_hotspot_lines", sql.HOTSPOTS_DENSE_SQL),
    ("sink_hotspot_tuples", sql.HOTSPOTS_SPARSE_TUPLES_SQL),
    ("sink_full_ranking", sql.FULL_RANKING_SQL),
    ("hotspots_by_weekday", sql.HOTSPOTS_BY_WEEKDAY_SQL),
    ("hotspots_hourly", sql.HOTSPOTS_HOURLY_SQL),
    ("hotspots_by_date", sql.HOTSPOTS_BY_DATE_SQL),
    ("hotspots_dropoff", sql.HOTSPOTS_DROPOFF_SQL),
    ("hotspots_fine_grid", sql.HOTSPOTS_FINE_GRID_SQL),
    ("hotspots_by_study_area", sql.HOTSPOTS_BY_STUDY_AREA_SQL),
    ("daily_hotspot_reports", sql.DAILY_HOTSPOT_REPORTS_SQL),
    ("emerging_hotspot_trend", sql.EMERGING_HOTSPOT_TREND_SQL),
    ("cell_daily_series", sql.CELL_DAILY_SERIES_SQL),
    ("trip_parse_audit", sql.TRIP_PARSE_AUDIT_SQL),
    ("trip_quarantine", sql.TRIP_QUARANTINE_SQL),
    ("trip_ingest", sql.TRIP_INGEST_SQL),
    ("duplicate_trips", sql.DUPLICATE_TRIPS_SQL),
    ("project_trips", sql.PROJECT_TRIPS_SQL),
    ("make_points", sql.MAKE_POINTS_SQL),
    ("spatial_range_query", sql.SPATIAL_RANGE_QUERY_SQL),
]


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf, con, name, query):
    got = [tuple(r) for r in getattr(jobs, name)(spark, sf).collect()]
    want = con.execute(query).fetchall()
    assert normalized(got) == normalized(want)
