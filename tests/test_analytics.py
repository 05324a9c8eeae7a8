"""Clusters, forecasts, sketches and duplicate detection against exact or brute-force answers."""

import itertools
import random

from pyspark.sql import functions as F
from hotcube.operators.quality import duplicate_rows
from hotcube.operators.sketches import approx_count_quantiles, approx_distinct_cells, approx_heavy_cells
from hotcube.operators.trends import mann_kendall, weekly_median_forecast
from hotcube.plans import jobs


def brute_components(cells):
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for a in cells:
        for d in itertools.product((-1, 0, 1), repeat=3):
            b = (a[0] + d[0], a[1] + d[1], a[2] + d[2])
            if b in parent:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in cells:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_mann_kendall_brute_force(spark):
    rng = random.Random(3)
    rows, want = [], {}
    for cell in range(20):
        zs = [rng.choice([0.5, 1.0, 1.0, 2.0, rng.random()]) for _ in range(31)]
        rows += [(cell, 0, t + 1, z) for t, z in enumerate(zs)]
        s = sum((zs[j] > zs[i]) - (zs[j] < zs[i]) for i in range(31) for j in range(i + 1, 31))
        rising = sum(zs[t] > zs[t - 1] for t in range(1, 31))
        want[(cell, 0)] = (s, rising)
    df = spark.createDataFrame(rows, "cx int, cy int, t int, z double").repartition(5)
    got = {(r.cx, r.cy): (r.mk_s, r.rising_days) for r in mann_kendall(df).collect()}
    assert got == want


def test_forecast_beats_mean_baseline(spark, data_root):
    for sf in ("sf0.01", "odd"):
        d = f"{data_root}/{sf}"
        counts = jobs.pickup_counts(spark, d)
        pred = weekly_median_forecast(counts)
        assert pred.where(F.col("n_pred") < 0).count() == 0
        actual = counts.where(F.col("t") > 24).select("cx", "cy", "t", F.col("n").alias("actual"))
        train = counts.where(F.col("t") <= 24).groupBy("cx", "cy").agg((F.sum("n") / 24).alias("mean"))
        scored = pred.join(train, ["cx", "cy"]).join(actual, ["cx", "cy", "t"], "left").fillna(0, ["actual"])
        mae = scored.agg(F.avg(F.abs(F.col("n_pred") - F.col("actual"))), F.avg(F.abs(F.col("mean") - F.col("actual")))).first()
        assert mae[0] <= mae[1], (sf, mae)
        assert pred.count() == train.count() * 7


def test_sketches_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    from hotcube.plans import analyses

    cells = analyses.grid_points(jobs.pickup_points(spark, d))
    counts = jobs.pickup_counts(spark, d)
    exact = {(r.cx, r.cy, r.t): r.n for r in counts.collect()}
    est = approx_distinct_cells(cells).first().occupied_cells
    assert abs(est - len(exact)) <= 0.05 * len(exact)
    values = sorted(exact.values())
    c = len(values)
    for r in approx_count_quantiles(counts).collect():
        lo = values.index(r.n_q) + 1
        hi = c - values[::-1].index(r.n_q)
        assert lo - 0.01 * c <= r.q * c <= hi + 0.01 * c
    total = sum(values)
    phi = 0.001
    heavy = {(r.cx, r.cy, r.t): r.n_est for r in approx_heavy_cells(cells, phi).collect()}
    assert all(k in heavy for k, n in exact.items() if n >= phi * total)
    assert all(exact[k] >= phi * total / 2 and abs(exact[k] - v) <= phi * total / 2 for k, v in heavy.items())


def test_duplicates_with_nulls_and_spaces(spark):
    # Made-up rows: repeats, nulls in different places, and values differing only by white space.
    rows = [("a", None, "1"), ("a", None, "1"), ("a", "1", None), (None, "a", "1"), ("a ", None, "1"), ("a", None, "1"), ("b", "b", "b")]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    got = {tuple(r[:3]): r.copies for r in duplicate_rows(df).collect()}
    assert got == {("a", None, "1"): 3}


def test_cluster_summary_matches_members(spark, data_root):
    d = f"{data_root}/sf0.01"
    summary = jobs.hotspot_cluster_summary(spark, d).collect()
    members = jobs.hotspot_clusters(spark, d).collect()
    scores = {(r.cx, r.cy, r.t): r.z for r in jobs.dense_scores(spark, d).collect()}
    counts = {(r.cx, r.cy, r.t): r.n for r in jobs.cell_counts(spark, d).collect()}
    groups = {}
    for m in members:
        groups.setdefault((m.cluster_cx, m.cluster_cy, m.cluster_t), []).append((m.cx, m.cy, m.t))
    assert len(summary) == len(groups)
    for s in summary:
        cells = groups[(s.cluster_cx, s.cluster_cy, s.cluster_t)]
        best = max(cells, key=lambda c: (scores[c], -c[0], -c[1], -c[2]))
        assert s.cells == len(cells) and s.first_t == min(c[2] for c in cells) and s.last_t == max(c[2] for c in cells)
        assert (s.peak_cx, s.peak_cy, s.peak_t) == best and s.peak_z == scores[best]
        assert s.pickups == sum(counts.get(c, 0) for c in cells)


def test_ingested_path_equals_text_path(spark, data_root):
    d = f"{data_root}/sf0.01"
    assert sorted(map(tuple, jobs.hotspots_sparse_ingested(spark, d).collect())) == sorted(map(tuple, jobs.hotspots_sparse(spark, d).collect()))


def test_sampled_hotspots_track_the_exact_ranking(spark, data_root):
    """A 10% sample's top 50 should fall almost entirely within the exact top 200 (all 50 do on these tables)."""
    from hotcube.grid import DEFAULT_GRID as g

    d = f"{data_root}/sf0.01"
    sampled = jobs.hotspots_sampled(spark, d).collect()
    assert len(sampled) == 50 and sorted(r.rank for r in sampled) == list(range(50))
    exact = jobs.sort_scores(spark, d).where(F.col("position") < 200).collect()
    best = {(r.cy * g.size + g.y0, r.cx * g.size + g.x0, r.t - 1) for r in exact}
    assert sum((r.lat, r.lon, r.time_step) in best for r in sampled) >= 45
