"""Exact ridge regression on calendar categories and on names that are nested in each other.

The model is ``b + calendar part effects + inner name effect + outer name
effect``, with every category's effect penalised by ``alpha`` and ``b`` free. One
grouped aggregate gives each inner name (a counter) its sums; each one's effect
follows from them, then each outer name's (its site's), and what is left is one
small system for the calendar, however many names there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions import calendar as cal
from velocast.operators.joins import broadcast_if_small
from velocast.session import materialize

PARTS = {"year": None, "month": range(1, 13), "day": range(1, 32), "weekday": range(7), "hour": range(24)}


@dataclass
class NestedRidge:
    """A fitted model: ``intercept``, effect per calendar category, and one table of effects per name column."""

    intercept: float
    calendar: dict[tuple[str, int], float]
    names: dict[str, DataFrame]
    time: str

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with ``prediction``; categories unseen in training add nothing."""
        total, parts = F.lit(self.intercept), cal.date_parts(self.time)
        for part in PARTS:
            effects = [x for (p, v), e in self.calendar.items() if p == part for x in (F.lit(v), F.lit(e))]
            total = total + F.coalesce(F.create_map(*effects)[parts[part]], F.lit(0.0))
        out = df
        for i, (column, table) in enumerate(self.names.items()):
            side = broadcast_if_small(table.select(F.col(column).alias(f"_name{i}"), F.col("effect").alias(f"_effect{i}")))
            out = out.join(side, out[column].eqNullSafe(side[f"_name{i}"]), "left")
            total = total + F.coalesce(f"_effect{i}", F.lit(0.0))
        return out.select(*df.columns, total.alias("prediction"))

    def save(self, path: str) -> None:
        """Write all effects as one table per kind: ``calendar`` and a folder per name column."""
        spark = next(iter(self.names.values())).sparkSession
        rows = [("intercept", None, self.intercept), *[(p, v, e) for (p, v), e in self.calendar.items()]]
        spark.createDataFrame(rows, "part string, value int, effect double").write.parquet(f"{path}/calendar")
        for column, table in self.names.items():
            table.write.parquet(f"{path}/{column}")


def _products(table: DataFrame, weight: str, width: int) -> np.ndarray:
    """Sum over the rows of ``weight`` * z z', where z is the column ``z``; each task adds up its own rows."""
    def run(batches):
        total = np.zeros((width, width))
        for b in batches:
            if b.num_rows:
                z = b.column("z").flatten().to_numpy().reshape(b.num_rows, width)
                total += (z * b.column(weight).to_numpy()[:, None]).T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "x"])

    cells = table.select(weight, "z").mapInArrow(run, "cell long, x double").groupBy("cell").agg(F.sum("x").alias("x")).toPandas()
    return cells.sort_values("cell").x.to_numpy().reshape(width, width) if len(cells) else np.zeros((width, width))


def is_nested(df: DataFrame, inner: str, outer: str) -> bool:
    """Whether every value of ``inner`` occurs with one value of ``outer`` only."""
    pairs = df.select(inner, outer).distinct()
    return pairs.groupBy(inner).count().where("count > 1").isEmpty()


def daily_sums(train: DataFrame, label: str, names: list[str], time: str = "date") -> DataFrame:
    """Labelled rows as one row per combination of ``names`` and ``of_day``: arrays ``n`` and ``y`` of counts and label sums by hour."""
    rows, hours = train.where(F.col(label).isNotNull()), PARTS["hour"]
    at = lambda h: F.hour(time) == h
    sums = [*[F.count_if(at(h)).alias(f"_n{h}") for h in hours], *[F.sum(F.when(at(h), F.col(label)).otherwise(0.0)).alias(f"_y{h}") for h in hours]]
    table = rows.groupBy(*names, F.to_date(time).alias("of_day")).agg(*sums)
    return materialize(table.select(*names, "of_day", F.array(*[F.col(f"_n{h}").cast("double") for h in hours]).alias("n"), F.array(*[f"_y{h}" for h in hours]).alias("y")))


def fit_nested_ridge(daily: DataFrame, inner: str, outer: str, time: str = "date", alpha: float = 1.0) -> NestedRidge:
    """The exact minimiser on the rows behind ``daily`` (:func:`daily_sums`); ``inner`` must be nested in ``outer``.

    A missing name is a name of its own. ``time`` names the timestamp column of rows to predict.
    """
    hours, parts = PARTS["hour"], cal.date_parts("of_day")
    # One row per day of the calendar.
    days = daily.groupBy("of_day").agg(*[F.sum(F.col(c)[h]).alias(f"{c}{h}") for c in "ny" for h in hours]).select("*", *[parts[p].alias(p) for p in PARTS if p != "hour"]).toPandas()
    categories = [(p, int(v)) for p, values in PARTS.items() for v in (values or sorted(days.year.unique()))]
    hot = np.column_stack([np.tile(np.arange(24), len(days)) == v if p == "hour" else np.repeat(days[p].to_numpy() == v, 24) for p, v in categories])
    z = np.column_stack([np.ones(len(hot)), hot])
    n, y = (days[[f"{c}{h}" for h in hours]].to_numpy(dtype=float).ravel() for c in "ny")
    gram = np.zeros((z.shape[1] + 1,) * 2)
    gram[:-1, :-1] = (z * n[:, None]).T @ z
    gram[-1, :-1] = gram[:-1, -1] = z.T @ y

    width = len(categories) + 2
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda a, x: a + x)
    share = [F.col("n")[v] if p == "hour" else F.when(parts[p] == v, F.col("_n")).otherwise(0.0) for p, v in categories]
    counted = daily.withColumn("_n", total("n")).select(inner, outer, F.array("_n", *share, total("y")).alias("z"))
    inners = materialize(counted.groupBy(inner, outer).agg(F.array(*[F.sum(F.col("z")[i]) for i in range(width)]).alias("z"))
                         .withColumn("n", F.col("z")[0]).withColumn("weight", 1 / (F.col("n") + alpha)))
    outers = materialize(inners.groupBy(outer).agg(
        (alpha / (1 + F.sum(F.col("n") * F.col("weight")))).alias("weight"),
        F.array(*[F.sum(F.col("z")[i] * F.col("weight")) for i in range(width)]).alias("z")))
    left = gram - _products(inners, "weight", width) - _products(outers, "weight", width)
    system = left[:-1, :-1] + np.diag([0.0] + [alpha] * len(categories))
    effects = np.linalg.solve(system, left[:-1, -1])

    # A name's effect is what the calendar leaves of its label sum, shrunk by the penalty.
    residual = F.col("z")[width - 1] - sum((F.col("z")[i] * float(e) for i, e in enumerate(effects)), F.lit(0.0))
    of_outer = outers.select(outer, (F.col("weight") / alpha * residual).alias("effect"))
    side = of_outer.select(F.col(outer).alias("_outer"), F.col("effect").alias("_of_outer"))
    of_inner = inners.join(broadcast_if_small(side), inners[outer].eqNullSafe(side["_outer"])).select(
        inner, (F.col("weight") * (residual - F.col("n") * F.col("_of_outer"))).alias("effect"))
    names = {inner: materialize(of_inner), outer: materialize(of_outer)}
    return NestedRidge(float(effects[0]), {c: float(e) for c, e in zip(categories, effects[1:])}, names, time)
