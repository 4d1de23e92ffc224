"""Anomaly report and holiday-by-hour profile, checked against plain pandas loops.

The small frames below are made up for the tests; the table checks read sf0.001
and the odd tables (nulls, repeats, re-sent corrections).
"""

import datetime as dt
import os
import re

import numpy as np
import pandas as pd
import pytest

from conftest import data_root
from velocast.operators import timeseries
from velocast.plans import quality


def ts(s):
    return dt.datetime.fromisoformat(s)


def brute_anomalies(readings: pd.DataFrame, min_zero_hours=quality.MIN_ZERO_RUN_HOURS,
                    factor=quality.SPIKE_IQR_FACTOR) -> set:
    df = readings.dropna(subset=["counter_id", "date", "bike_count"])
    df = df.assign(counter_id=df["counter_id"].astype(str))
    counts = df.groupby(["counter_id", "date"], as_index=False)["bike_count"].max()
    counts["hour"] = counts["date"].dt.hour
    q = counts.groupby(["counter_id", "hour"])["bike_count"].quantile([0.25, 0.75]).unstack()
    out = set()
    for cid, series in counts.sort_values("date").groupby("counter_id"):
        kinds = []
        for _, r in series.iterrows():
            q1, q3 = q.loc[(cid, r["hour"]), 0.25], q.loc[(cid, r["hour"]), 0.75]
            fence = q3 + factor * (q3 - q1)
            if r["bike_count"] == 0:
                kinds.append(("zero_run", None))
            elif q3 > q1 and r["bike_count"] > fence:
                kinds.append(("spike", fence))
            else:
                kinds.append((None, None))
        rows = list(series.itertuples())
        i = 0
        while i < len(rows):
            kind = kinds[i][0]
            j = i
            while j + 1 < len(rows) and kinds[j + 1][0] == kind:
                j += 1
            if kind is not None and (kind == "spike" or j - i + 1 >= min_zero_hours):
                run = rows[i:j + 1]
                fence = min(f for _, f in kinds[i:j + 1]) if kind == "spike" else None
                out.add((cid, kind, run[0].date.to_pydatetime(), run[-1].date.to_pydatetime(), j - i + 1,
                         float(max(r.bike_count for r in run)), None if fence is None else round(fence, 6)))
            i = j + 1
    return out


def as_set(df) -> set:
    return {(r.counter_id, r.kind, r.start, r.end, r.hours, r.peak, None if r.fence is None else round(r.fence, 6))
            for r in df.collect()}


def test_anomalies_small_series(spark):
    start = ts("2021-01-04 00:00:00")
    rows = []
    # Counter a: 30 zero hours with one missing hour and one null inside, then normal traffic
    # with one spike at hour 8 of the fourth day.
    for h in range(30):
        if h != 10:
            rows.append(("a", start + dt.timedelta(hours=h), None if h == 12 else 0.0))
    for d in range(2, 8):
        for h in range(24):
            count = 10.0 + h + d
            if d == 4 and h == 8:
                count = 900.0
            rows.append(("a", start + dt.timedelta(days=d, hours=h), count))
    # A repeated row and a re-sent correction: the larger count wins.
    rows.append(("a", start + dt.timedelta(days=3, hours=5), 18.0))
    rows.append(("a", start + dt.timedelta(days=3, hours=5), 7.0))
    # Counter b: a zero run too short to report.
    rows += [("b", start + dt.timedelta(hours=h), 0.0) for h in range(5)]
    rows.append(("b", start + dt.timedelta(hours=5), 3.0))
    rows.append((None, start, 1.0))
    df = spark.createDataFrame(rows, "counter_id string, date timestamp, bike_count double")
    got = as_set(quality.anomalies(quality.hourly_counts(df)))
    zero = [r for r in got if r[1] == "zero_run"]
    assert zero == [("a", "zero_run", start, start + dt.timedelta(hours=29), 28, 0.0, None)]
    spikes = [r for r in got if r[1] == "spike"]
    assert [(r[0], r[2], r[5]) for r in spikes] == [("a", start + dt.timedelta(days=4, hours=8), 900.0)]
    assert got == brute_anomalies(df.toPandas())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counter_anomalies_matches_brute_force(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    got = as_set(quality.counter_anomalies(spark, tables_dir))
    readings = pd.read_parquet(os.path.join(tables_dir, "counter_hours.parquet"),
                               columns=["counter_id", "date", "bike_count"])
    assert got == brute_anomalies(readings)
    assert any(r[1] == "zero_run" for r in got) or folder == "odd"


def test_label_runs_extra_aggregate(spark):
    rows = [("s", ts("2021-01-01 00:00:00"), "x", 1.0), ("s", ts("2021-01-01 03:00:00"), "x", 4.0),
            ("s", ts("2021-01-01 04:00:00"), None, 2.0), ("s", ts("2021-01-01 05:00:00"), "x", 3.0)]
    df = spark.createDataFrame(rows, "k string, t timestamp, lab string, v double")
    from pyspark.sql import functions as F
    out = timeseries.label_runs(df, "t", ["k"], "lab", "v", extra={"total": F.sum("v")}).orderBy("start").collect()
    assert [(r.rows, r.peak, r.total) for r in out] == [(2, 4.0, 5.0), (1, 3.0, 3.0)]


def test_readings_are_audited_without_moving_their_texts(spark):
    marked = quality.broken_rules(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plan = marked._jdf.queryExecution().toString()
    assert "hashpartitioning(source" in plan and not re.search(r"hashpartitioning\(source#\d+, counter_id", plan)
