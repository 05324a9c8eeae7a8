"""Running cell counts from a stream of trip files, and the hot spots over them.

The stream is a folder of trip files (Parquet or CSV, all columns text).  Each
micro-batch is parsed and binned like the batch jobs, and a streaming
aggregation keeps the running count of every cell in Spark's state store,
which is saved in the query's checkpoint.  No watermark is set: a day-of-month
cell can receive rows at any time, so no row is dropped for being late, and the
state holds one row per occupied cell.

After each batch the updated cells (with their absolute running counts)
replace their rows in the count table: the batch writes a new snapshot, made of
the previous snapshot's other rows and the updated ones.  A snapshot holds one
row per occupied cell, so its size follows the grid, not the stream.  Snapshots
take turns in three folders, ``slot=0`` to ``slot=2``: each replaces the one
three batches before it, so the table does not grow with the number of batches,
and a reader has two batches' time to finish.  A replayed batch starts again from
the snapshot before it and rewrites its own folder with the same rows, so a
restart after a stop neither loses nor double counts rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hotcube.grid import DEFAULT_GRID, GridSpec
from hotcube.operators.cube import CELL, cell_counts
from hotcube.plans.analyses import grid_points, trip_points
from hotcube.sources.trips import TRIP_COLUMNS

TRIP_SCHEMA = ", ".join(f"{c} string" for c in TRIP_COLUMNS)
COUNT_SCHEMA = "cx int, cy int, t int, n bigint"
TOP_SCHEMA = "rank int, lat double, lon double, time_step int, z double"
#: Snapshots kept at a time.
SLOTS = 3


def trip_stream(spark: SparkSession, source: str, fmt: str = "parquet", files_per_batch: int | None = None, glob: str | None = None) -> DataFrame:
    """Trip rows arriving as files in ``source`` (all columns text)."""
    reader = spark.readStream.schema(TRIP_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)  # a file with other columns fails
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(source)


def running_counts(trips: DataFrame, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Streaming aggregation: count per occupied cell, kept in state."""
    return cell_counts(grid_points(trip_points(trips), spec))


def _snapshots(spark: SparkSession, path: str, schema: str) -> DataFrame:
    from pyspark.errors import AnalysisException

    schema = f"{schema}, slot int, batch_id bigint"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_rows(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of the latest snapshot in ``path`` (before a given batch); none before the first batch.

    The latest is found from the names of the folders alone.
    """
    snapshots = _snapshots(spark, path, schema)
    numbers = {int(n) for f in snapshots.inputFiles() for n in re.findall(r"/batch_id=(\d+)/", f)}
    last = max((n for n in numbers if before is None or n < before), default=-1)
    return snapshots.where(F.col("batch_id") == last).drop("slot", "batch_id")


def write_latest(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's snapshot in place of the one ``SLOTS`` batches before it."""
    numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    writer = numbered.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_id")
    writer.parquet(f"{path}/slot={batch_id % SLOTS}")


def write_updates(table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: write snapshot ``N`` from snapshot ``< N`` and the batch's updated cells."""

    def sink(updates: DataFrame, batch_id: int) -> None:
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in updates.schema)
        before = latest_rows(updates.sparkSession, f"{table}/snapshot", schema, batch_id)
        kept = before.join(updates.select(*CELL), list(CELL), "left_anti")
        write_latest(kept.unionByName(updates), f"{table}/snapshot", batch_id)

    return sink


def read_count_table(spark: SparkSession, table: str) -> DataFrame:
    """Current counts: the latest snapshot."""
    return latest_rows(spark, f"{table}/snapshot", COUNT_SCHEMA)


def start_counts(
    trips: DataFrame,
    table: str,
    checkpoint: str,
    spec: GridSpec = DEFAULT_GRID,
    on_batch: Callable[[int], None] | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the running-count query writing to ``table``.

    ``on_batch(batch_id)`` runs after each batch's counts are stored (the hot
    spots use it).  ``available_now`` processes what is there and stops.
    ``state_partitions`` sets how many partitions hold the running counts; it
    is fixed in the checkpoint when the query first starts (later values are
    ignored by Spark), and defaults to the session's shuffle partitions.
    """
    return start_running(running_counts(trips, spec), table, checkpoint, on_batch, available_now, state_partitions)


def start_running(
    running: DataFrame,
    table: str,
    checkpoint: str,
    on_batch: Callable[[int], None] | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the streaming aggregate ``running``, one row per ``cx, cy, t``, current in ``table``; see ``start_counts``."""
    store = write_updates(table)

    def sink(updates: DataFrame, batch_id: int) -> None:
        store(updates, batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    writer = (
        running.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if state_partitions is None:
        return writer.start()
    spark = running.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def hotspot_refresher(spark: SparkSession, table: str, out: str, spec: GridSpec = DEFAULT_GRID, k: int = 50) -> Callable[[int], None]:
    """After a batch: rank the current counts and store the top ``k``."""
    from hotcube.plans.analyses import hotspots_sparse

    def refresh(batch_id: int) -> None:
        current = read_count_table(spark, table)
        write_latest(hotspots_sparse(current, spec, k), f"{out}/top", batch_id)

    return refresh


def read_latest_hotspots(spark: SparkSession, out: str) -> DataFrame:
    """The top ``k`` stored by the latest batch."""
    return latest_rows(spark, f"{out}/top", TOP_SCHEMA)
