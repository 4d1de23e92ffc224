"""Rain losses, reading-time texts and further jobs, worked out by hand on made-up rows."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from velocast.functions.measures import parse_reading_time
from velocast.plans import alignment, rollups, traffic
from velocast.sources import tables


def test_rain_losses_compare_with_dry_peers(spark):
    rows = [  # Mondays and Tuesdays of March 2021 at 8, one Saturday, one wet hour without peers
        (1, "1-1", datetime(2021, 3, 1, 8), 100.0, 0.0), (1, "1-1", datetime(2021, 3, 2, 8), 200.0, 0.0),
        (1, "1-1", datetime(2021, 3, 8, 8), 90.0, 1.5), (1, "1-1", datetime(2021, 3, 9, 8), 30.0, 0.2),
        (1, "1-1", datetime(2021, 3, 6, 8), 5.0, 0.0), (1, "1-1", datetime(2021, 3, 1, 9), 70.0, 2.0),
        (1, "1-1", datetime(2021, 3, 3, 8), 999.0, None), (2, "2-1", datetime(2021, 3, 1, 8), 1.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "site_id long, counter_id string, date timestamp, bike_count double, rr1 double")
    assert [tuple(r) for r in traffic.rain_losses(df).collect()] == [(1, 2, 120.0, 300.0)]


@pytest.mark.parametrize("text, expected", [
    ("2021-03-01 16:05:09", "2021-03-01 16:05:09"), ("2021-03-01T17:00:00", "2021-03-01 17:00:00"), ("2021/03/01", "2021-03-01 00:00:00"),
    ("1/3/2021", "2021-03-01 00:00:00"), ("01/03/2021", "2021-03-01 00:00:00"), (None, None)])
def test_reading_times(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string").select(parse_reading_time("t").cast("string").alias("t"))
    assert df.first().t == expected


@pytest.mark.parametrize("text", ["31/2/2021", "2021-13-01 00:00:00", "1-3-2021", "soon", "", "2021-03-01", " 1/3/2021"])
def test_unreadable_times_stop_the_job(spark, text):
    df = spark.createDataFrame([(text,)], "t string").select(parse_reading_time("t"))
    with pytest.raises(Exception, match="unreadable reading time: " + text):
        df.collect()


def test_seasonal_error_uses_earlier_readings_only(spark):
    days = [(f"2021-0{m}-0{d} 08:00:00", c) for m, d, c in ((3, 1, 9.0), (3, 8, 9.0), (5, 3, 99.0))]
    df = spark.createDataFrame([("1-1", d, c) for d, c in days], "counter_id string, date string, bike_count double").withColumn("date", F.to_timestamp("date"))
    row = traffic.seasonal_rmse(df).first()
    assert row.n == 1 and abs(row.rmse - 2.302585) < 1e-5  # ln 100 against ln 10


def test_hourly_weather_is_filled_between_complete_reports(spark, tmp_path):
    measures = ["t", "ff", "pres", "rafper", "u", "vv", "rr1", "rr3", "rr6", "rr12", "td", "ww", "raf10", "etat_sol"]

    def report(hour: int, value: float, **other):
        row = dict.fromkeys([f.name for f in tables.WEATHER_OBS.fields]) | dict.fromkeys(measures, value) | other
        return tuple((row | {"numer_sta": 7, "date": datetime(2021, 3, 1, hour)})[f.name] for f in tables.WEATHER_OBS.fields)

    rows = [report(0, 1.0, rr1=-0.1), report(3, 4.0), report(3, 6.0), report(5, 9.0), report(6, 50.0, td=None)]
    rows += [report(h, 9.0) for h in (7, 8)]
    spark.createDataFrame(rows, tables.WEATHER_OBS).write.parquet(f"{tmp_path}/weather_obs.parquet")
    got = {r.date.hour: (r.t, r.rr1) for r in alignment.prepare_weather_hourly(spark, str(tmp_path)).collect()}
    assert got.keys() == set(range(9))
    assert [round(got[h][0], 6) for h in range(9)] == [1.0, 2.333333, 3.666667, 5.0, 7.0, 9.0, 9.0, 9.0, 9.0]
    assert got[0][1] == 0.0


def test_index_compares_counters_present_in_both_weeks(spark, tmp_path):
    def reading(counter, day, count):
        row = dict.fromkeys([f.name for f in tables.COUNTER_HOURS.fields]) | {"counter_id": counter, "date": datetime(2021, 3, day, 8), "bike_count": count}
        return tuple(row[f.name] for f in tables.COUNTER_HOURS.fields)

    rows = [reading("a", 1, 100.0), reading("a", 8, 150.0), reading("b", 8, 900.0), reading("b", 22, 30.0), reading("a", 8, 150.0), reading("b", 29, 60.0)]
    spark.createDataFrame(rows, tables.COUNTER_HOURS).write.parquet(f"{tmp_path}/counter_hours.parquet")
    got = [(r.week_end.day, r.pairs, r.change, round(r["index"], 6)) for r in traffic.traffic_index(spark, str(tmp_path)).orderBy("week_end").collect()]
    assert got == [(7, 0, None, 100), (14, 1, 1.5, 150), (21, 0, None, 150), (28, 0, None, 150), (4, 1, 2.0, 300)]


def test_lags_count_calendar_weeks(spark):
    weeks = [("2021-03-01", 1.0, 9.0), ("2021-03-08", 2.0, 5.0), ("2021-03-22", 4.0, 3.0), ("2021-03-29", None, 1.0)]
    df = spark.createDataFrame(weeks, "start string, mean_cases double, mean_log double").withColumn("start", F.to_date("start"))
    got = {r.lag: r for r in rollups.lagged_line(df, 5).collect()}
    assert [got[i].n for i in range(6)] == [3, 2, 1, 2, 1, 0]
    assert (got[1].slope, got[1].intercept) == (-4 / 3, 5 + 4 / 3) and round(got[1].r, 9) == -1
    assert got[2].slope is None and got[5].intercept is None


def test_lagged_counts_fill_gaps_and_move_readings_once(spark):
    start = datetime(2021, 3, 1)
    read = {h: float(h % 50) for h in range(400) if h % 90 != 5}
    df = spark.createDataFrame([("a", start + timedelta(hours=h), c) for h, c in read.items()], "counter_id string, date timestamp, bike_count double")
    table = traffic.lagged_counts(df)
    assert table._jdf.queryExecution().toString().split("== Physical Plan ==")[1].count("Exchange hashpartitioning") == 1
    got, filled = table.orderBy("date").collect(), []
    for h in range(400):
        filled.append(read.get(h, filled[h - 168] if h >= 168 else None))
        week = [c for c in filled[max(0, h - 168):h] if c is not None]
        assert (got[h].date, got[h].bike_count, got[h].filled) == (start + timedelta(hours=h), filled[h], h not in read)
        assert (got[h].day_before, got[h].week_before) == (filled[h - 24] if h >= 24 else None, filled[h - 168] if h >= 168 else None)
        assert got[h].week_mean == (pytest.approx(sum(week) / len(week)) if week else None)


def test_seasonal_means_group_readings_once(spark):
    mondays = [("a", datetime(2021, 3, d, 8), float(d)) for d in (1, 8, 15, 22, 29)] + [("a", datetime(2021, 3, 29, 8), 3.0), ("b", datetime(2021, 3, 1, 8), 0.0)]
    readings = spark.createDataFrame(mondays, "counter_id string, date timestamp, bike_count double")
    rows = spark.createDataFrame([(c, datetime(2021, 4, 5, h)) for c, h in (("a", 8), ("c", 8), ("a", 9))], "counter_id string, date timestamp")
    means = traffic.seasonal_means(readings, rows)
    assert "Window" not in means._jdf.queryExecution().toString()
    logs = [math.log1p(d) for d in (1, 8, 15, 22, 29)]
    got = {(r.counter_id, r.date.hour): (r.log_bike_count, r.used) for r in means.collect()}
    assert got == {("a", 8): (pytest.approx(sum(logs[1:]) / 4), 4), ("c", 8): (pytest.approx(sum(logs) / 6), 6), ("a", 9): (None, 0)}
