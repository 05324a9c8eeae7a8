"""Round trips through files: text sinks, CSV scan, ingestion, streams and batch merges."""

import os

import pytest
from pyspark.sql import functions as F

from hotcube.plans import analyses
from hotcube.plans.ingest import ingest_trips, read_typed
from hotcube.sources import text
from hotcube.sources.trips import TRIP_COLUMNS, read_trip_csv
from hotcube.streaming import counts as stream_counts
from hotcube.streaming import upsert
from tests.conftest import trip_rows

ROWS = [
    ("2015-01-15 10:00:00", "-73.985", "40.755"),
    ("2015-01-15 10:00:00", "-73.985", "40.755"),
    ("2015-01-16 11:00:00", " -73.975 ", "40.755"),
    ("2015-01-01 00:00:00", "-74.25", "40.5"),
    ("2015-01-31 23:59:59", "-73.7", "40.9"),
    ("2015-01-02 08:00:00", "-74.23", "40.51"),
    ("2015-02-30 08:00:00", "-73.98", "40.75"),
    ("2015-01-03 08:00:00", "N/A", "40.75"),
    ("2015-01-03 08:00:00", "-73.98", None),
    ("2015-01-03 08:00:00", "0", "0"),
]


def full_rows(spark, rows):
    """Nineteen-column trip rows (made up for the test) from (time, lon, lat) triples."""
    out = []
    for ts, lon, lat in rows:
        r = {c: "1" for c in TRIP_COLUMNS}
        r.update(tpep_pickup_datetime=ts, pickup_longitude=lon, pickup_latitude=lat)
        out.append(tuple(r[c] for c in TRIP_COLUMNS))
    return spark.createDataFrame(out, ", ".join(f"{c} string" for c in TRIP_COLUMNS))


def test_short_ranking_round_trip(spark, scratch_dir):
    counts = analyses.point_counts(analyses.trip_points(trip_rows(spark, ROWS)))
    top = analyses.hotspots_sparse(counts)
    path = text.write_short_ranking(top, text.hotspot_tuple(), os.path.join(scratch_dir, "tuples"))
    back = text.parse_hotspot_tuples(text.read_lines_in_order(spark, path)).collect()
    want = top.select("rank", "lon", "lat", "time_step", "z").collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, want))
    lines = open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.startswith("part-")][0]).read().splitlines()
    assert lines[0].startswith("(") and lines[0].endswith(")") and " " not in lines[0]
    path2 = text.write_short_ranking(top, text.hotspot_line(), os.path.join(scratch_dir, "lines"))
    back2 = text.parse_hotspot_lines(text.read_lines_in_order(spark, path2)).collect()
    assert sorted(map(tuple, back2)) == sorted(map(tuple, top.collect()))


def test_sorted_lines_keep_global_order_across_files(spark, scratch_dir):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7 % 5000).alias("v"))
    # Keep the sort's partitions apart so that the output has several part files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = text.write_sorted_lines(df.repartition(5), [F.col("v").desc()], F.col("v").cast("string"), os.path.join(scratch_dir, "sorted"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) > 1
    back = text.read_lines_in_order(spark, path).orderBy("position").collect()
    assert [int(r.value) for r in back] == list(range(4999, -1, -1))
    assert [r.position for r in back] == list(range(5000))


def test_csv_scan_by_header_name(spark, scratch_dir):
    trips = full_rows(spark, ROWS)
    folder = os.path.join(scratch_dir, "csv")
    trips.select(*reversed(trips.columns)).coalesce(2).write.option("header", True).option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(folder)
    got = read_trip_csv(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(ROWS, key=str)
    trips.select("vendor_id", "pickup_latitude").write.option("header", True).csv(os.path.join(scratch_dir, "partial"))
    with pytest.raises(ValueError, match="tpep_pickup_datetime"):
        read_trip_csv(spark, os.path.join(scratch_dir, "partial"))


def test_csv_files_with_headers_of_their_own(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "mixed")
    os.makedirs(folder)
    for name, text in {"a.csv": "x,y,z\n1,2,3\n", "b.csv": "z,extra,x,y\n6,0,4,5\n", "empty.csv": ""}.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    assert {tuple(r) for r in read_trip_csv(spark, folder, ("x", "y", "z")).collect()} == {("1", "2", "3"), ("4", "5", "6")}
    with pytest.raises(ValueError, match="a.csv.*extra"):
        read_trip_csv(spark, folder, ("x", "extra"))


def test_two_ingested_inputs_stay_readable(spark, data_root):
    from hotcube.plans import jobs

    small = jobs.trip_ingest(spark, f"{data_root}/sf0.001")
    before = small.count()
    assert jobs.trip_ingest(spark, f"{data_root}/sf0.01").count() > before == small.count()


def test_ingest_rerun_replaces_output(spark, scratch_dir):
    trips = full_rows(spark, ROWS)
    typed, quarantine = os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "quarantine")
    for _ in range(2):
        ingest_trips(trips, typed, quarantine)
    out = read_typed(spark, typed)
    assert out.count() == 7
    assert sorted(r.day for r in out.collect()) == [1, 2, 3, 15, 15, 16, 31]
    q = spark.read.parquet(quarantine)
    assert sorted(r.reason for r in q.collect()) == ["bad_pickup_latitude", "bad_pickup_longitude", "bad_pickup_time"]
    assert set(os.listdir(typed)) >= {"day=15", "day=1"}


def test_stream_counts_survive_restart(spark, scratch_dir):
    trips = full_rows(spark, ROWS * 3)
    source, table, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "table", "ckpt"))
    first, second = trips.randomSplit([0.5, 0.5], seed=3)
    for part in (first, second):
        part.repartition(2).write.mode("append").parquet(source)
        stream_counts.start_counts(stream_counts.trip_stream(spark, source, files_per_batch=1), table, ckpt).awaitTermination()
    got = {tuple(r[:3]): r.n for r in stream_counts.read_count_table(spark, table).collect()}
    want = {tuple(r[:3]): r.n for r in analyses.point_counts(analyses.trip_points(trips)).collect()}
    assert got == want
    # Restarting with no new files changes nothing.
    stream_counts.start_counts(stream_counts.trip_stream(spark, source, files_per_batch=1), table, ckpt).awaitTermination()
    assert {tuple(r[:3]): r.n for r in stream_counts.read_count_table(spark, table).collect()} == want


def test_streaming_hotspots_match_batch(spark, scratch_dir):
    trips = full_rows(spark, ROWS * 2)
    source, table, out, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "table", "out", "ckpt"))
    trips.repartition(3).write.parquet(source)
    refresh = stream_counts.hotspot_refresher(spark, table, out)
    stream_counts.start_counts(stream_counts.trip_stream(spark, source, files_per_batch=1), table, ckpt, on_batch=refresh).awaitTermination()
    got = sorted(map(tuple, stream_counts.read_latest_hotspots(spark, out).collect()))
    want = sorted(map(tuple, analyses.hotspots_sparse(analyses.point_counts(analyses.trip_points(trips))).collect()))
    assert got == want


def test_old_snapshots_are_replaced(spark, scratch_dir):
    from hotcube.streaming.counts import latest_rows, write_latest

    for batch in (0, 1, 2, 3, 4, 4):
        write_latest(spark.createDataFrame([(batch,)], "v int"), f"{scratch_dir}/table", batch)
    kept = [f for _, folders, _ in os.walk(f"{scratch_dir}/table") for f in folders if f.startswith("batch_id=")]
    assert sorted(kept) == ["batch_id=2", "batch_id=3", "batch_id=4"]
    assert [r.v for r in latest_rows(spark, f"{scratch_dir}/table", "v int").collect()] == [4]
    assert [r.v for r in latest_rows(spark, f"{scratch_dir}/table", "v int", before=4).collect()] == [3]
    assert latest_rows(spark, f"{scratch_dir}/none", "v int").count() == 0


def test_faded_hotspots_equal_a_plain_computation(spark, scratch_dir):
    """Late pickups, a pickup years before the others, two batches of files and a restart between them."""
    import numpy as np

    from hotcube.grid import DEFAULT_GRID as grid
    from hotcube.streaming import decayed
    from tests.test_planar_places_and_circulation import plain_scores

    random = np.random.default_rng(2)
    spots = [(f"2015-01-{d:02d} {h:02d}:30:15", i, j) for d, h, i, j in zip(*(random.integers(a, b, 300) for a, b in ((1, 29), (0, 24), (20, 26), (10, 15))))]
    spots += [("2009-07-01 00:00:00", 3, 3), ("2015-01-31 23:59:59", 22, 12)]
    trips = full_rows(spark, [(ts, str(grid.x0 + 0.01 * i + 0.005), str(grid.y0 + 0.01 * j + 0.005)) for ts, i, j in spots] + ROWS[-4:])
    source, folder, checkpoint = (os.path.join(scratch_dir, n) for n in ("src", "hot", "ckpt"))
    for part in trips.randomSplit([0.5, 0.5], seed=3):
        part.coalesce(2).write.mode("append").parquet(source)
        decayed.start_decayed(stream_counts.trip_stream(spark, source, files_per_batch=1), folder, checkpoint).awaitTermination()
    got = decayed.read_decayed(spark, folder).orderBy("rank").collect()

    times = np.array([s[0].replace(" ", "T") for s in spots], "datetime64[s]")
    x = np.zeros((grid.nx, grid.ny))
    for (_, i, j), age in zip(spots, (times.max() - times).astype(float) / 86400):
        x[i, j] += 0.5**age
    z = plain_scores(x, 1)
    want = sorted(z, key=lambda c: (-round(z[c], 6), c))[:50]
    cells = [(round((r.lon - grid.x0) / 0.01), round((r.lat - grid.y0) / 0.01)) for r in got]
    assert cells == want and [r["rank"] for r in got] == list(range(50))
    np.testing.assert_allclose([r.z for r in got], [z[c] for c in want], rtol=1e-9)
    np.testing.assert_allclose([r.weight for r in got], [x[c] for c in want], rtol=1e-9)


def test_upsert_is_idempotent(spark, scratch_dir):
    table = os.path.join(scratch_dir, "counts")
    batches = []
    for i, rows in enumerate((ROWS[:4], ROWS[4:], ROWS[:2])):
        path = os.path.join(scratch_dir, f"batch-{i}")
        full_rows(spark, rows).write.parquet(path)
        batches.append(path)
    for path in batches:
        assert upsert.merge_trip_files(spark, table, path)
    assert not upsert.merge_trip_files(spark, table, batches[1])
    got = {tuple(r[:3]): r.n for r in upsert.read_counts(spark, table).collect()}
    everything = full_rows(spark, ROWS[:4] + ROWS[4:] + ROWS[:2])
    want = {tuple(r[:3]): r.n for r in analyses.point_counts(analyses.trip_points(everything)).collect()}
    assert got == want


def test_global_position_across_partitions(spark):
    from hotcube.operators.ranking import score_order, with_global_position

    # 455 distinct cells (13 * 7 * 5), with many tied scores.
    rows = [(i % 13, i % 7, 1 + i % 5, float((i * 37) % 101)) for i in range(455)]
    df = spark.createDataFrame(rows, "cx int, cy int, t int, z double").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_global_position(df, score_order()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = sorted({(r[0], r[1], r[2]): r[3] for r in rows}.items(), key=lambda kv: (-kv[1], kv[0]))
    assert sorted((r.position, (r.cx, r.cy, r.t)) for r in got) == [(i, k) for i, (k, _) in enumerate(want)]


def test_typed_table_feeds_the_same_analysis(spark, scratch_dir):
    from hotcube.plans.ingest import typed_points

    trips = full_rows(spark, ROWS * 4)
    typed = os.path.join(scratch_dir, "typed")
    ingest_trips(trips, typed, os.path.join(scratch_dir, "quarantine"))
    from_table = analyses.hotspots_sparse(analyses.point_counts(typed_points(spark, typed))).collect()
    from_text = analyses.hotspots_sparse(analyses.point_counts(analyses.trip_points(trips))).collect()
    assert sorted(map(tuple, from_table)) == sorted(map(tuple, from_text))
    pruned = typed_points(spark, typed, first_day=15, last_day=15)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and pruned.count() == 8
