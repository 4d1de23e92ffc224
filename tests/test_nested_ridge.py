"""The exact calendar ridge against its closed form over one-hot vectors."""

import datetime
import os
import random

import numpy as np
from velocast.models.nested_ridge import daily_sums, fit_nested_ridge


def one_hot(rows: list[tuple]) -> np.ndarray:
    parts = [(d.year, d.month + 100, d.day + 200, d.weekday() + 300, d.hour + 400, str(counter), f"at {site}") for counter, site, d, _ in rows]
    seen = sorted({p for r in parts for p in r}, key=str)
    return np.array([[1.0] + [float(c in r) for c in seen] for r in parts])


def test_predictions_equal_the_closed_form(spark):
    rng, start = random.Random(2), datetime.datetime(2020, 11, 1)
    rows = []
    for i in range(700):
        counter = rng.randrange(12) or None
        rows.append((counter and f"c{counter}", None if counter is None else f"s{counter % 4}", start + datetime.timedelta(hours=rng.randrange(2500)), rng.random() * 4 + (counter or 0)))
    df = spark.createDataFrame([*rows, ("c1", "s1", start, None)], "counter string, site string, date timestamp, y double")
    model = fit_nested_ridge(daily_sums(df, "y", ["counter", "site"]), "counter", "site", alpha=2.0)
    x, y = one_hot(rows), np.array([r[3] for r in rows])
    exact = x @ np.linalg.solve(x.T @ x + 2.0 * np.diag([0.0] + [1.0] * (x.shape[1] - 1)), x.T @ y)
    got = model.transform(df.where("y IS NOT NULL").coalesce(1)).toPandas()
    key = ["counter", "site", "date", "y"]
    want = df.where("y IS NOT NULL").toPandas().assign(prediction=exact)
    both = [t.sort_values(key).prediction.to_numpy() for t in (got, want)]
    assert np.allclose(*both, atol=1e-8)
    unseen = model.transform(spark.createDataFrame([("new", "new", datetime.datetime(2031, 11, 1))], "counter string, site string, date timestamp")).first()
    parts = {("month", 11), ("day", 1), ("weekday", 5), ("hour", 0)}
    assert np.isclose(unseen.prediction, model.intercept + sum(e for c, e in model.calendar.items() if c in parts))
