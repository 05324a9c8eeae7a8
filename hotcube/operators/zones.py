"""Named zones: which of them touch, how hot they are, and how many trips run between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.functions.cells import axis_span, bucket_index, gi_star
from hotcube.functions.parsing import parse_decimal
from hotcube.operators.ranking import with_global_position
from hotcube.operators.spatial_join import points_in_rects
from hotcube.operators.stats import squared
from hotcube.session import materialize, stored
from hotcube.sources.trips import DROPOFF_LAT, DROPOFF_LON, PICKUP_LAT, PICKUP_LON

#: Moves along the trips between two looks at whether the shares still change.
MOVES_PER_ROUND = 5


def touching_zones(zones: DataFrame, size: float = 0.01) -> DataFrame:
    """``zone_id, neighbour`` for zones whose closed rectangles share a point; each zone is its own neighbour.

    Zones are filed under every bucket they cover and meet in the first bucket
    that both cover, so that each pair is found once.
    """
    low = {"bx": bucket_index(F.col("x1"), 0.0, size), "by": bucket_index(F.col("y1"), 0.0, size)}
    high = {"bx": bucket_index(F.col("x2"), 0.0, size), "by": bucket_index(F.col("y2"), 0.0, size)}
    filed = zones.select("zone_id", "x1", "y1", "x2", "y2", low["bx"].alias("fx"), low["by"].alias("fy"), F.explode(F.sequence(low["bx"], high["bx"])).alias("bx"))
    filed = filed.withColumn("by", F.explode(F.sequence(F.col("fy"), high["by"])))
    other = filed.select("bx", "by", *(F.col(c).alias(f"o_{c}") for c in ("zone_id", "x1", "y1", "x2", "y2", "fx", "fy")))
    first = (F.col("bx") == F.greatest("fx", "o_fx")) & (F.col("by") == F.greatest("fy", "o_fy"))
    touch = F.expr("x1 <= o_x2 and o_x1 <= x2 and y1 <= o_y2 and o_y1 <= y2")
    return filed.join(other, ["bx", "by"]).where(first & touch).select("zone_id", F.col("o_zone_id").alias("neighbour"))


def zone_hotspots(counts: DataFrame, zones: DataFrame, steps: int) -> DataFrame:
    """Gi* of every zone and step: ``rank, zone_id, zone_name, t, n, s, w, z``.

    ``counts`` holds ``zone_id, t, n`` of the zones with points.  Neighbours are
    touching zones at most one step away.  Ranks count from 0 over the whole
    table; they and the scores are null if all counts are equal.
    """
    counts, pairs = materialize(counts), materialize(touching_zones(zones))
    cells = steps * zones.count()
    near = F.sequence(F.greatest(F.col("t") - 1, F.lit(1)), F.least(F.col("t") + 1, F.lit(steps)))
    sent = counts.withColumnRenamed("zone_id", "neighbour").join(pairs, "neighbour").select("zone_id", "n", F.explode(near).alias("t"))
    sums = sent.groupBy("zone_id", "t").agg(F.sum("n").alias("s"))
    sizes = pairs.groupBy("zone_id").agg(F.count(F.lit(1)).alias("zones_near"))
    mean = F.coalesce(F.sum("n"), F.lit(0)) / F.lit(max(1, cells))
    mean_square = F.coalesce(F.sum(squared(F.col("n"))), F.lit(0)).cast("double") / F.lit(max(1, cells))
    moments = counts.agg(mean.alias("m"), F.sqrt(F.greatest(mean_square - mean * mean, F.lit(0.0))).alias("sd"))
    every = zones.select("zone_id", "zone_name", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("t"))
    scored = every.join(sizes, "zone_id").join(counts, ["zone_id", "t"], "left").join(sums, ["zone_id", "t"], "left").fillna(0, ["n", "s"])
    scored = scored.withColumn("w", (F.col("zones_near") * axis_span(F.col("t"), 1, steps)).cast("bigint"))
    scored = scored.withColumn("z", gi_star(F.col("s"), F.col("w"), moments.select("m").scalar(), moments.select("sd").scalar(), cells))
    placed = with_global_position(scored, [F.col("z").desc_nulls_last(), F.col("zone_id").asc(), F.col("t").asc()])
    rank = F.when(F.col("z").isNotNull(), F.col("position")).cast("int")
    return placed.select(rank.alias("rank"), "zone_id", "zone_name", "t", "n", "s", "w", "z")


def zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips from each zone to each zone: ``from_zone, to_zone, trips`` for pairs with a trip.

    A trip counts for every zone that holds its pickup and every zone that holds
    its drop-off.  Raw trips with an unreadable position are left out.
    """
    edges = [F.col(c).alias(f"_{c}") for c in ("x1", "y1", "x2", "y2")]
    ends = {"lon": PICKUP_LON, "lat": PICKUP_LAT, "to_lon": DROPOFF_LON, "to_lat": DROPOFF_LAT}
    runs = trips.select(*(parse_decimal(c).alias(name) for name, c in ends.items())).dropna()
    started = points_in_rects(runs, zones.select(F.col("zone_id").alias("from_zone"), *edges))
    ended = started.select("from_zone", F.col("to_lon").alias("lon"), F.col("to_lat").alias("lat"))
    both = points_in_rects(ended, zones.select(F.col("zone_id").alias("to_zone"), *edges))
    return both.groupBy("from_zone", "to_zone").agg(F.count(F.lit(1)).alias("trips"))


def zone_circulation(flows: DataFrame, restart: float = 0.15, tolerance: float = 1e-5) -> DataFrame:
    """Where taxis gather in the long run: ``zone_id, pickup_share, long_run_share``.

    ``flows`` holds ``from_zone, to_zone, trips``.  A taxi's next trip starts where its
    last one ended.  With probability ``restart``, and wherever no trip leaves, it
    begins anew like an average pickup.

    Starting anew adds the same mix of zones however often it happens.  It is
    therefore enough to let one unit of new taxis follow the trips until each has
    started anew, and to scale the sums to 1 in the end.  The first guess already has
    about the right total.  Work stops when no zone changes by more than ``tolerance``
    of itself in a round.
    """
    flows = stored(flows)
    leaving = flows.groupBy("from_zone").agg(F.sum("trips").alias("leaving"))
    share = F.col("leaving") / leaving.agg(F.sum("leaving")).scalar()
    starts = stored(leaving.select(F.col("from_zone").alias("zone_id"), share.alias("mass")))
    moves = stored(flows.join(leaving, "from_zone").select("from_zone", "to_zone", ((1 - restart) * F.col("trips") / F.col("leaving")).alias("part")))
    mass, change = starts.select("zone_id", (F.col("mass") / restart).alias("mass")), 1.0
    while change > tolerance:
        before = mass.withColumnRenamed("mass", "before")
        for _ in range(MOVES_PER_ROUND):
            moved = moves.join(mass.withColumnRenamed("zone_id", "from_zone"), "from_zone").select(F.col("to_zone").alias("zone_id"), (F.col("part") * F.col("mass")).alias("mass"))
            mass = moved.unionByName(starts).groupBy("zone_id").agg(F.sum("mass").alias("mass"))
        mass = stored(mass)
        moved_by = F.abs(1 - F.coalesce("before", F.lit(0.0)) / F.col("mass"))
        change = mass.join(before, "zone_id", "left").agg(F.coalesce(F.max(moved_by), F.lit(0.0))).first()[0]
    long_run = F.col("mass") / mass.agg(F.sum("mass")).scalar()
    shares = mass.select("zone_id", long_run.alias("long_run_share")).join(starts.withColumnRenamed("mass", "pickup_share"), "zone_id", "left")
    return shares.fillna(0.0, ["pickup_share"]).select("zone_id", "pickup_share", "long_run_share")
