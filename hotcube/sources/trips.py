"""Trip sources: Parquet tables and folders of header CSV files.

Raw trip columns stay text until parsing (see ``hotcube.functions.parsing``), so
a bad value in one column never breaks the scan of the others.  Readers select
columns by name; Parquet then reads only those columns from storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PICKUP_TIME = "tpep_pickup_datetime"
PICKUP_LON = "pickup_longitude"
PICKUP_LAT = "pickup_latitude"
DROPOFF_TIME = "tpep_dropoff_datetime"
DROPOFF_LON = "dropoff_longitude"
DROPOFF_LAT = "dropoff_latitude"

# The three columns the pickup analyses need, in this order.
PICKUP_COLUMNS = (PICKUP_TIME, PICKUP_LON, PICKUP_LAT)
# The nineteen columns of a monthly trip file, in file order.
TRIP_COLUMNS = (
    "vendor_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "rate_code_id",
    "store_and_fwd_flag",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table (file or folder)."""
    return spark.read.parquet(path)


def require_columns(found: Sequence[str], columns: Sequence[str], what: str) -> None:
    missing = [c for c in columns if c not in found]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}; found {list(found)}")


def read_trip_csv(spark: SparkSession, folder: str, columns: Sequence[str] = PICKUP_COLUMNS) -> DataFrame:
    """Read a folder of header CSV trip files and return ``columns`` as text.

    Columns are found by each file's own header, in any order, and the others are
    ignored.  Nothing is inferred: every value comes back as the file's text,
    surrounding spaces included.  Raises ``ValueError`` naming the first file that
    lacks a needed column.  Files without a single line are passed over.
    """
    options = {"header": True, "inferSchema": False, "mode": "PERMISSIVE", "multiLine": False}
    layouts: dict[str, list[str]] = {}
    for path, line in sorted(file_headers(spark, folder).collect()):  # a name and a header for each file
        layouts.setdefault(line, []).append(path)
    if not layouts:
        raise ValueError(f"CSV folder {folder} holds no file with a header")
    parts = []
    for line, alike in layouts.items():
        header = spark.read.options(**options).csv(spark.sparkContext.parallelize([line], 1)).columns
        require_columns(header, columns, f"CSV file {alike[0]}")
        rows = spark.read.options(**options).schema(StructType([StructField(c, StringType()) for c in header])).csv(folder)
        parts.append((rows if len(layouts) == 1 else rows.where(F.col("_metadata.file_path").isin(alike))).select(*columns))
    return reduce(DataFrame.unionByName, parts)


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """``path, header`` of every text file in a folder that has a line with content: the first such line, found in one job for all files."""
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_path").alias("path"), "value", F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at")
    )
    first = F.min_by("value", F.struct("start", "at")).alias("header")
    return lines.where(F.trim("value") != "").groupBy("path").agg(first)


def project_trips(trips: DataFrame, columns: Sequence[str] = PICKUP_COLUMNS) -> DataFrame:
    """Keep only the pickup time, longitude and latitude text of each trip row."""
    require_columns(trips.columns, columns, "trip table")
    return trips.select(*columns)
