"""Per-cell series over time: trend statistics and short-term forecasts.

A planar cell's series has one value per step (31 for days of the month), so
each group is small and fixed in size; the statistics run as array functions
inside the JVM, with no pairs of rows materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _series(df: DataFrame, value: str) -> DataFrame:
    """Per planar cell, ``values``: ``value`` ordered by ``t``."""
    ordered = F.array_sort(F.collect_list(F.struct("t", F.col(value).alias("v"))))
    return df.groupBy("cx", "cy").agg(F.transform(ordered, lambda e: e["v"]).alias("values"))


def mann_kendall(scores: DataFrame) -> DataFrame:
    """Mann-Kendall ``S`` of each cell's ``z`` series and its number of rising steps.

    ``mk_s`` is the sum over step pairs ``t1 < t2`` of ``sign(z(t2) - z(t1))``;
    ``rising_days`` counts steps whose ``z`` exceeds the previous step's.  Rows
    with a null ``z`` are left out first.
    """
    series = _series(scores.where(F.col("z").isNotNull()), "z")
    v = F.col("values")
    size = F.size(v)

    def pair_signs(i):
        return F.aggregate(
            F.sequence(i + 1, size - 1),
            F.lit(0).cast("bigint"),
            lambda acc, j: acc + F.signum(v[j] - v[i]).cast("bigint"),
        )

    mk = F.when(size > 1, F.aggregate(F.sequence(F.lit(0), size - 2), F.lit(0).cast("bigint"), lambda acc, i: acc + pair_signs(i))).otherwise(0)
    rising = F.when(
        size > 1,
        F.aggregate(F.sequence(F.lit(1), size - 1), F.lit(0).cast("bigint"), lambda acc, i: acc + F.when(v[i] > v[i - 1], 1).otherwise(0)),
    ).otherwise(0)
    return series.select("cx", "cy", mk.cast("bigint").alias("mk_s"), rising.cast("bigint").alias("rising_days"))


def weekly_median_forecast(counts: DataFrame, train_steps: int = 24, horizon_end: int = 31, period: int = 7) -> DataFrame:
    """Forecast each cell's counts for steps ``train_steps + 1 .. horizon_end``.

    Trained on steps ``1..train_steps`` only, with empty steps as zeros, for
    cells with at least one point in that range.  The prediction is the cell's
    median daily count times a factor for the step's phase in a ``period``-step
    cycle: the mean total of that phase's training steps over the mean total of
    all training steps.  The median suits the mean-absolute-error target on
    sparse, bursty counts better than the mean does.
    """
    train = counts.where(F.col("t").between(1, train_steps))
    by_cell = train.groupBy("cx", "cy").agg(F.map_from_entries(F.collect_list(F.struct("t", "n"))).alias("_m"))
    filled = F.array_sort(
        F.transform(F.sequence(F.lit(1), F.lit(train_steps)), lambda i: F.coalesce(F.try_element_at("_m", i), F.lit(0)).cast("double"))
    )
    lo, hi = (train_steps - 1) // 2, train_steps // 2
    median = (filled[lo] + filled[hi]) / 2
    cells = by_cell.select("cx", "cy", median.alias("median"))

    phase = ((F.col("t") - 1) % period).alias("phase")
    totals = train.groupBy(phase).agg(F.sum("n").alias("tot"))
    days = counts.sparkSession.range(1, train_steps + 1, numPartitions=1).select(((F.col("id") - 1) % period).cast("int").alias("phase"))
    days = days.groupBy("phase").agg(F.count(F.lit(1)).alias("days"))
    overall = train.agg((F.sum("n") / F.lit(train_steps)).alias("daily")).select("daily").scalar()
    factors = days.join(totals, "phase", "left").select(
        "phase", F.when(overall > 0, F.coalesce("tot", F.lit(0)) / F.col("days") / overall).otherwise(1.0).alias("factor")
    )
    future = cells.withColumn("t", F.explode(F.sequence(F.lit(train_steps + 1), F.lit(horizon_end))))
    return future.join(F.broadcast(factors), ((F.col("t") - 1) % period) == F.col("phase")).select(
        "cx", "cy", F.col("t").cast("int"), (F.col("median") * F.col("factor")).alias("n_pred")
    )
