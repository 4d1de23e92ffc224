"""Operator edge cases on small frames built here (all values are made up for the tests)."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from velocast.functions import calendar as cal
from velocast.functions.measures import clamp_negative, comfort_index, numeric_or_null, parse_day_first, rain_intensity
from velocast.models import linear
from velocast.operators import clean, joins, ordering, profile, timeseries


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_filter_time_range_bare_end_date_is_midnight(spark):
    df = spark.createDataFrame([(ts("2021-01-31 00:00:00"),), (ts("2021-01-31 01:00:00"),)], "date timestamp")
    out = clean.filter_time_range(df, "date", None, "2021-01-31").collect()
    assert [r.date for r in out] == [ts("2021-01-31 00:00:00")]


def test_drop_sparse_columns_keeps_at_threshold(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, None), (None, None)], "a int, b int")
    assert clean.drop_sparse_columns(df, 0.8).columns == ["a"]


def test_clamp_negative_keeps_null(spark):
    df = spark.createDataFrame([(None,), (-0.1,), (2.0,)], "x double")
    assert [r[0] for r in df.select(clamp_negative("x")).collect()] == [None, 0.0, 2.0]


def test_numeric_or_null(spark):
    df = spark.createDataFrame([("1.5",), ("x",), (" 2 ",), (None,)], "s string")
    assert [r[0] for r in df.select(numeric_or_null("s")).collect()] == [1.5, None, 2.0, None]


def test_parse_day_first_accepts_unpadded_and_rejects_invalid(spark):
    df = spark.createDataFrame([("1/3/2021",), ("01/03/2021",), ("31/02/2021",)], "s string")
    got = [r[0] for r in df.select(parse_day_first("s")).collect()]
    assert got == [dt.date(2021, 3, 1), dt.date(2021, 3, 1), None]


def test_asof_backward_ties_and_nulls(spark):
    base = dt.datetime(2021, 1, 1)
    left = spark.createDataFrame([(base + dt.timedelta(hours=h),) for h in (0, 1, 2, 3, 4, 9)], "date timestamp")
    right = spark.createDataFrame(
        [(base + dt.timedelta(hours=1), 10.0, 0), (base + dt.timedelta(hours=1), 11.0, 1),
         (base + dt.timedelta(hours=3), None, 2), (base + dt.timedelta(hours=5), 50.0, 3)],
        "date timestamp, t double, pos long")
    out = joins.asof_backward(left, right, ["t"], tie_order="pos").orderBy("date").collect()
    assert [r.t for r in out] == [None, 11.0, 11.0, None, None, 50.0]


def test_asof_backward_spans_days(spark):
    left = spark.createDataFrame([(ts("2021-01-03 05:00:00"),), (ts("2021-01-01 00:00:00"),)], "date timestamp")
    right = spark.createDataFrame([(ts("2021-01-01 00:00:00"), 1.0, 0)], "date timestamp, t double, pos long")
    out = joins.asof_backward(left, right, ["t"], tie_order="pos").collect()
    assert sorted(r.t for r in out) == [1.0, 1.0]


def test_describe_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = profile.describe_numeric(df, ["x"]).first()
    assert r["count"] == 4 and r["mean"] == 4.0
    assert math.isclose(r["std"], 4.082483, rel_tol=1e-6)
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 4.75)


def _march(spark):
    rows = [(ts("2021-03-01 00:00:00"), 1.0), (ts("2021-03-07 23:00:00"), 2.0),
            (ts("2021-03-08 00:00:00"), 4.0), (ts("2021-03-22 05:00:00"), 8.0)]
    return spark.createDataFrame(rows, "date timestamp, v double")


def test_weekly_sum_and_mean(spark):
    df = _march(spark)
    s = {r.week_end.isoformat(): r.total for r in
         timeseries.resample_weekly(df, "date", {"total": F.sum("v")}, fill={"total": 0.0}).collect()}
    assert s == {"2021-03-07": 3.0, "2021-03-14": 4.0, "2021-03-21": 0.0, "2021-03-28": 8.0}
    m = {r.week_end.isoformat(): r.m for r in timeseries.resample_weekly(df, "date", {"m": F.avg("v")}).collect()}
    assert m == {"2021-03-07": 1.5, "2021-03-14": 4.0, "2021-03-21": None, "2021-03-28": 8.0}


def test_monthly_mean(spark):
    out = timeseries.resample_monthly(_march(spark), "date", {"m": F.avg("v")}).collect()
    assert [(r.month_end.isoformat(), r.m) for r in out] == [("2021-03-31", 3.75)]


def test_correlation_pairwise_complete_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0), (4.0, None, 5.0)],
                               "a double, b double, c double")
    out = {(r.a, r.b): r.r for r in profile.correlation_long(df, ["a", "b", "c"]).collect()}
    assert math.isclose(out[("a", "b")], 0.993399, rel_tol=1e-6)
    assert out[("b", "a")] == out[("a", "b")]
    assert all(out[(x, "c")] is None and out[("c", x)] is None for x in "abc")


def test_histogram_bins_and_constant_column(spark):
    df = spark.createDataFrame([(float(x),) for x in range(5)], "x double")
    assert [r.n for r in profile.histogram(df, "x", 4).orderBy("bin").collect()] == [1, 1, 1, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = profile.histogram(const, "x", 4).orderBy("bin").collect()
    assert [r.n for r in rows] == [0, 0, 2, 0]
    assert rows[0].lo == 2.5 and rows[-1].hi == 3.5


def test_rolling_mean_rows(spark):
    vals = [None, 1, None, 3, 5, 7, 9, 11, 13]
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(vals)], "i int, v double")
    out = [r.rolling for r in timeseries.rolling_mean_rows(df, "v", ["i"]).orderBy("i").collect()]
    assert out == [None, 1, 1, 2, 3, 4, 5, 6, 8]


def test_rolling_mean_by_position_matches_single_window(spark):
    rng = np.random.default_rng(3)
    vals = [None if rng.random() < 0.2 else float(x) for x in rng.integers(0, 100, 200)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "p long, v double")
    blocked = {r.p: r.rolling for r in timeseries.rolling_mean_by_position(df, "v", "p", 7, block=16).collect()}
    plain = {r.p: r.rolling for r in timeseries.rolling_mean_rows(df, "v", ["p"]).collect()}
    assert blocked == plain


def test_interpolate_linear(spark):
    vals = [None, 1, None, None, 4, None, None]
    base = dt.datetime(2021, 1, 1)
    df = spark.createDataFrame([(base + dt.timedelta(hours=i), None if v is None else float(v))
                                for i, v in enumerate(vals)], "date timestamp, v double")
    out = [r.v for r in timeseries.interpolate_linear(df, "date", ["v"]).orderBy("date").collect()]
    assert out == [None, 1, 2, 3, 4, 4, 4]


def test_first_difference(spark):
    vals = [5, 8, None, 15, 14]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v long")
    out = [r["diff"] for r in timeseries.first_difference(df, "v", ["i"]).orderBy("i").collect()]
    assert out == [0, 3, 0, 0, -1]


def test_weekday_weekend_and_parts(spark):
    df = spark.createDataFrame([(ts("2021-03-07 23:00:00"),)], "date timestamp")
    r = df.select(cal.weekday("date").alias("w"), cal.is_weekend("date").alias("e"),
                  cal.day_name("date").alias("n")).first()
    assert (r.w, r.e, r.n) == (6, 1, "Sunday")


def test_comfort_and_rain(spark):
    df = spark.createDataFrame([(284.0, 50.0, 0.0, None, 0.2, 1.0)],
                               "t double, u double, rr1 double, rr3 double, rr6 double, rr12 double")
    r = df.select(comfort_index().alias("c"), rain_intensity().alias("ri")).first()
    assert math.isclose(r.c, 209.75) and r.ri == 2


def test_row_ids_dense_and_stable_under_repartition(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"), F.col("id"))
    a = ordering.assign_row_ids(df.repartition(3), ["k", "id"]).select("k", "row_id").collect()
    b = ordering.assign_row_ids(df.repartition(11), ["k", "id"], partitions=5).select("k", "row_id").collect()
    assert sorted(r.row_id for r in a) == list(range(5000))
    assert {r.k: r.row_id for r in a} == {r.k: r.row_id for r in b} == {k: k for k in range(5000)}


def test_sample_n_exact_and_seeded(spark):
    df = spark.range(500).select(F.col("id").alias("k"))
    a = [r.k for r in clean.sample_n(df, 50, 42, "k").collect()]
    b = [r.k for r in clean.sample_n(df.repartition(7), 50, 42, "k").collect()]
    assert len(set(a)) == 50 and sorted(a) == sorted(b)


def test_keep_largest_per_key_is_order_free(spark):
    rows = [("c", 1, 5.0, "x"), ("c", 1, 9.0, "y"), ("c", 1, 9.0, "y"), ("d", 1, 2.0, "z")]
    df = spark.createDataFrame(rows, "k string, h int, v double, s string")
    out = sorted(tuple(r) for r in clean.keep_largest_per_key(df, ["k", "h"], "v", ["v", "s"]).collect())
    assert out == [("c", 1, 9.0, "y"), ("d", 1, 2.0, "z")]


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3))
    y = 2 + x @ np.array([1.0, -2.0, 0.5]) + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, y double")
    b0, w = linear.solve_ridge(linear.ridge_stats(df, ["a", "b", "c"], "y")[None], 1.0)
    xc, yc = x - x.mean(0), y - y.mean()
    w_ref = np.linalg.solve(xc.T @ xc + np.eye(3), xc.T @ yc)
    assert np.allclose(w, w_ref, rtol=1e-9)
    assert math.isclose(b0, y.mean() - x.mean(0) @ w_ref, rel_tol=1e-9)


def test_csv_round_trip_with_declared_schema(spark, tmp_path):
    from velocast.sources import tables

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    weather = tables.weather_obs(spark, root)
    path = str(tmp_path / "weather_csv")
    tables.write_csv(weather, path)
    back = tables.read_csv(spark, path, tables.WEATHER_OBS)
    assert back.columns == weather.columns
    assert back.exceptAll(weather).count() == 0 and weather.exceptAll(back).count() == 0


def test_file_position_spans_files_in_path_order(spark, tmp_path):
    # Three made-up files of 2, 3 and 1 rows; positions follow file path, then row order.
    from velocast.sources import tables
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("v", T.LongType())])
    for name, values in [("b", [20, 21, 22]), ("a", [10, 11]), ("c", [30])]:
        spark.createDataFrame([(v,) for v in values], schema).coalesce(1).write.parquet(str(tmp_path / name))
    paths = [str(tmp_path / n) for n in ("a", "b", "c")]
    raw = spark.read.schema(schema).parquet(*paths)
    got = sorted((r["_pos"], r["v"]) for r in tables.with_file_position(raw).collect())
    assert got == [(0, 10), (1, 11), (2, 20), (3, 21), (4, 22), (5, 30)]


def test_broadcast_if_small_falls_back_to_shuffle_join(spark):
    left = spark.range(100).withColumnRenamed("id", "k")
    right = spark.range(10).withColumnRenamed("id", "k")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = left.join(joins.broadcast_if_small(right, max_rows=10), "k")
        plain = left.join(joins.broadcast_if_small(right, max_rows=9), "k")
        assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plain._jdf.queryExecution().executedPlan().toString()
        assert plain.count() == hinted.count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_folded_columns_keep_rows_and_order(spark):
    rows = [("b", "y", 1), ("b", None, 2), (None, "x", 3), ("a", "z", 4), ("b", "y", 5)]
    df = spark.createDataFrame(rows, "k string, v string, n int")
    short, kinds = ordering.fold_columns(df, ["k", "v"])
    got = {r.n: (r["_key"], r["_kind"]) for r in short.collect()}
    assert got == {3: (None, 0), 4: (1, 1), 2: (2, 2), 1: (2, 3), 5: (2, 3)}
    assert sorted(tuple(r) for r in ordering.unfold_columns(short, kinds).select("n", "k", "v").collect()) == sorted((n, k, v) for k, v, n in rows)
