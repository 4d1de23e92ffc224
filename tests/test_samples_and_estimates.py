"""Samples, random test blocks and estimates, held against exact figures of the same readings."""

import os
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import pytest

from conftest import data_root
from velocast.operators.profile import hexbin_counts
from velocast.plans import cleaning, profiling


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def readings(spark, folder):
    return spark.read.parquet(f"{folder}/counter_hours.parquet").select(
        "counter_id", "date", "latitude", "longitude", "bike_count").collect()


def test_sampled_fraction_is_a_repeatable_subset(spark, folder, readings):
    sample = Counter(map(tuple, cleaning.sample_fraction(spark, folder).collect()))
    n = len(readings)
    assert not sample - Counter(map(tuple, readings))
    assert abs(sample.total() - 0.1 * n) <= 4 * (0.09 * n) ** 0.5
    assert sample == Counter(map(tuple, cleaning.sample_fraction(spark, folder).collect()))


def test_distinct_counters_are_within_a_twentieth(spark, folder, readings):
    exact = defaultdict(set)
    for r in readings:
        exact[r.date and r.date.date()].add(r.counter_id)
    found = {r.day: r.counters for r in profiling.approx_distinct_counters_per_day(spark, folder).collect() if r.day}
    assert found.keys() == exact.keys() - {None}
    for day, counters in found.items():
        n = len(exact[day] - {None})
        assert abs(counters - n) <= 0.05 * n


def test_count_quantiles_are_within_a_hundredth_of_their_rank(spark, folder, readings):
    counts = defaultdict(list)
    for r in readings:
        if r.bike_count is not None:
            counts[r.counter_id].append(r.bike_count)
    found = profiling.approx_count_quantiles(spark, folder).collect()
    assert {r.counter_id: r.n for r in found if r.n} == {c: len(v) for c, v in counts.items()}
    for r in found:
        values = sorted(counts[r.counter_id])
        for share, value in ((0.5, r.p50), (0.95, r.p95)):
            slack = 0.01 * len(values) + 1
            assert bisect_left(values, value) - slack <= share * len(values) <= bisect_right(values, value) + slack


def test_hexagons_count_the_points_nearest_to_their_centres(spark):
    rng = Random(3)
    points = [(0.0, 0.0), (12.0, 5.0)] + [(rng.uniform(0, 12), rng.uniform(0, 5)) for _ in range(400)]
    cells = hexbin_counts(spark.createDataFrame(points + [(None, 1.0)], "x double, y double"), "x", "y", 9).collect()
    # Nine hexagons across and five up: two lattices, the second half a step further both ways.
    wide, high = 12 / 9, 5 / 5
    centres = [(i * wide, j * high) for i in range(10) for j in range(6)]
    centres += [((i + 0.5) * wide, (j + 0.5) * high) for i in range(9) for j in range(5)]
    near = lambda p: min(centres, key=lambda c: ((p[0] - c[0]) / wide) ** 2 + 3 * ((p[1] - c[1]) / high) ** 2)
    exact = Counter(tuple(round(v, 4) for v in near(p)) for p in points)
    assert {(abs(round(c.x_center, 4)), abs(round(c.y_center, 4))): c.n for c in cells} == exact
