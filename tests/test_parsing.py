import pytest
from pyspark.sql import functions as F

from hotcube.functions.parsing import BAD_LATITUDE, BAD_LONGITUDE, BAD_TIME, parse_decimal, parse_timestamp, reject_reason
from hotcube.plans.analyses import trip_points
from tests.conftest import trip_rows


def test_decimal_rules(spark):
    values = ["-73.985", " -73.99 ", "\t40.75\t", "-74", "+1.5", "1e3", "2.5E-2", "0", "0.0",
              "", None, "x", "N/A", "-73.98.1", "4O.75", "73,98", "--73.9", "1.", ".5", "Infinity", "NaN", "1d",
              "-73.98075895321068921726"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = dict(zip(values, [r[0] for r in df.select(parse_decimal("v")).collect()]))
    assert got["-73.985"] == -73.985
    assert got[" -73.99 "] == -73.99
    assert got["\t40.75\t"] == 40.75
    assert got["-74"] == -74.0 and got["+1.5"] == 1.5 and got["1e3"] == 1000.0 and got["2.5E-2"] == 0.025
    assert got["0"] == 0.0 and got["0.0"] == 0.0
    assert got["-73.98075895321068921726"] == float("-73.98075895321068921726")
    for bad in ["", None, "x", "N/A", "-73.98.1", "4O.75", "73,98", "--73.9", "1.", ".5", "Infinity", "NaN", "1d"]:
        assert got[bad] is None, bad


def test_timestamp_rules(spark):
    good = {"2015-01-15 19:05:39": 15, "2016-02-29 23:59:59": 29, "2014-12-31 00:00:00": 31}
    bad = ["2015-02-30 10:00:00", "2015-02-29 10:00:00", "2015-01-32 00:00:00", "2015-01-01 25:10:00",
           "2015-01-00 10:00:00", "2015-01-01 24:00:00", "2015-01-01 10:60:00", "2015-01-01 10:00:60",
           "2015-1-5 09:30:00", "15/01/2015 10:00:00", "2015-01-05 16:53:48.000", "2015-01-23T17:27:21",
           " 2015-01-15 19:05:39", "", None]
    df = spark.createDataFrame([(v,) for v in list(good) + bad], "v string")
    rows = df.select("v", F.dayofmonth(parse_timestamp("v")).alias("d")).collect()
    got = {r.v: r.d for r in rows}
    for v, d in good.items():
        assert got[v] == d
    for v in bad:
        assert got[v] is None, v


def test_reject_reason_order(spark):
    df = trip_rows(spark, [("bad", "x", "y"), ("2015-01-01 00:00:00", "x", "y"), ("2015-01-01 00:00:00", "1", "y"),
                           ("2015-01-01 00:00:00", "1", "2")])
    reasons = [r[0] for r in df.select(reject_reason("tpep_pickup_datetime", "pickup_longitude", "pickup_latitude")).collect()]
    assert reasons == [BAD_TIME, BAD_LONGITUDE, BAD_LATITUDE, None]


def test_drop_and_fail_modes(spark):
    df = trip_rows(spark, [("2015-01-15 19:05:39", "-73.985", "40.755"), ("2015-01-32 00:00:00", "-73.985", "40.755")])
    assert trip_points(df, on_error="drop").count() == 1
    with pytest.raises(Exception, match="bad trip row"):
        trip_points(df, on_error="fail").collect()
    with pytest.raises(ValueError):
        trip_points(df, on_error="ignore")


def test_time_may_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("2015-01-15 10:00:00\n",), ("2015-01-15 10:00:00",)], "v string")
    assert [r.t is None for r in df.select(parse_timestamp("v").alias("t")).collect()] == [True, False]


def test_join_totals_of_no_matches(spark):
    from hotcube.operators.spatial_join import daily_join_totals

    none = spark.createDataFrame([], "cx int, cy int, t int, n bigint")
    assert [tuple(r) for r in daily_join_totals(none).collect()] == [(None, 0, 0)]
