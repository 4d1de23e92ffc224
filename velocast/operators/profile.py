"""Table profiling and distribution statistics, returned as small tables.

Each profile is one aggregate pass (plus, for quantile-based ones, a pass over
a value histogram), whatever the number of columns. Exact quantiles use
Spark's ``percentile``, which keeps a value -> count map per group and merges
partial maps; inputs are pre-counted per distinct value so a hot group costs
its distinct values, not its rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _long_rows(agg: DataFrame, structs: list[Column]) -> DataFrame:
    return agg.select(F.inline(F.array(*structs)))


def profile_schema(df: DataFrame) -> DataFrame:
    """Per column: name, Spark type name and non-null count."""
    agg = df.agg(*[F.count(_q(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    return _long_rows(agg, [
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)
    ])


def null_counts(df: DataFrame, only_positive: bool = True) -> DataFrame:
    """Per column: number of nulls; optionally only columns that have some."""
    agg = df.agg(*[F.count_if(_q(c).isNull()).alias(f"_nl{i}") for i, c in enumerate(df.columns)])
    res = _long_rows(agg, [F.struct(F.lit(c).alias("column"), F.col(f"_nl{i}").alias("nulls"))
                           for i, c in enumerate(df.columns)])
    return res.where(F.col("nulls") > 0) if only_positive else res


def null_percentages(df: DataFrame) -> DataFrame:
    """Per column: ``100 * nulls / rows``, ranked largest first (ties by name)."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_q(c).isNull()).alias(f"_nl{i}") for i, c in enumerate(df.columns)])
    res = agg.select(F.col("_rows"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_nl{i}").alias("_nulls"))
        for i, c in enumerate(df.columns)
    ])))
    res = res.select("column", (F.lit(100.0) * F.col("_nulls") / F.col("_rows")).alias("pct"))
    from pyspark.sql import Window

    # One row per column: the rank window covers a table of column names.
    w = Window.orderBy(F.col("pct").desc(), F.col("column").asc())
    return res.select(F.row_number().over(w).cast("int").alias("rank"), "column", "pct")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Per column: exact number of distinct non-null values (strings compared exactly)."""
    agg = df.agg(*[F.count_distinct(_q(c)).alias(f"_d{i}") for i, c in enumerate(df.columns)])
    return _long_rows(agg, [F.struct(F.lit(c).alias("column"), F.col(f"_d{i}").alias("distinct"))
                            for i, c in enumerate(df.columns)])


def value_counts(df: DataFrame, column: str, out: str = "n") -> DataFrame:
    """Rows per non-null value, most first."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(out)).orderBy(F.col(out).desc(), F.col(column)))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    Long form: the table is unpivoted once and each column is a group. All
    aggregates are partial/merge aggregates; ``percentile`` merges value->count
    maps, so its state is bounded by distinct values.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value")
    res = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile(F.col("value"), [0.25, 0.5, 0.75]).alias("_q"),
        F.max("value").alias("max"),
    )
    return res.select(
        "column", F.col("count").cast("long").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        "max",
    )


def correlation_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows, with n.

    Null when fewer than 2 complete rows or a side is constant there (no
    division error). Each row is expanded into one (pair, x, y) row per
    unordered pair, and one grouped aggregate of centred sums runs per pair.
    """
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("p"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for k, (a, b) in enumerate(pairs)
    ])).alias("_r")).select("_r.*")
    stats = long.groupBy("p").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    r = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    named = stats.select(F.element_at(names, (F.col("p") + 1).cast("int")).alias("_ab"), r.alias("r"),
                         F.col("n").cast("long").alias("n"))
    forward = named.select(F.col("_ab.a").alias("a"), F.col("_ab.b").alias("b"), "r", "n")
    backward = named.where(F.col("_ab.a") != F.col("_ab.b")).select(
        F.col("_ab.b").alias("a"), F.col("_ab.a").alias("b"), "r", "n")
    return forward.unionByName(backward)


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over [min, max] with the last bin closed; empty bins kept.

    A constant column is widened to [v - 0.5, v + 0.5]. Edges are ``lo + i *
    width`` with the last edge exactly ``max``, and a value on an edge goes to
    the bin that starts there.
    """
    vals = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    st = vals.agg(F.struct(F.min("x").alias("mn"), F.max("x").alias("mx")).alias("s")).scalar()
    # The one-row statistic is attached once as a column, so it is computed once.
    vals = vals.withColumn("_s", st)
    mn, mx = F.col("_s.mn"), F.col("_s.mx")
    lo = F.when(mn == mx, mn - 0.5).otherwise(mn)
    hi = F.when(mn == mx, mx + 0.5).otherwise(mx)
    width = (hi - lo) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return F.when(i >= bins, hi).otherwise(lo + i.cast("double") * width)

    raw = F.floor((F.col("x") - lo) / width).cast("int")
    raw = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    b1 = F.when((F.col("x") < edge(raw)) & (raw > 0), raw - 1).otherwise(raw)
    b2 = F.when((F.col("x") >= edge(b1 + 1)) & (b1 < bins - 1), b1 + 1).otherwise(b1)
    counts = vals.groupBy(b2.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).withColumn("_s", st)
    grid = grid.select("bin", edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"))
    return (grid.join(counts, "bin", "left")
            .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
            .where(F.col("lo").isNotNull()))


def kernel_density(df: DataFrame, column: str, points: int = 200, extend: float = 3.0) -> DataFrame:
    """Gaussian KDE on ``points`` evenly spaced x from ``min - extend*h`` to ``max + extend*h``.

    Bandwidth ``h = sample std * n^(-1/5)``. Values are pre-counted, so the
    work is (distinct values) x (points), summed with partial aggregation.
    """
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    counted = vals.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    st = vals.agg(F.struct(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
                           F.min("v").alias("mn"), F.max("v").alias("mx")).alias("s")).scalar()
    n, sd, mn, mx = (F.col(f"_s.{k}") for k in ("n", "sd", "mn", "mx"))
    h = sd * F.pow(n.cast("double"), F.lit(-0.2))
    start, stop = mn - F.lit(extend) * h, mx + F.lit(extend) * h
    step = (stop - start) / F.lit(float(points - 1))
    x = F.when(F.col("i") == points - 1, stop).otherwise(start + F.col("i").cast("double") * step)
    contrib = counted.withColumn("_s", st).select(
        "v", "w", "_s", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    contrib = contrib.select("i", (F.col("w") * F.exp(-0.5 * F.pow((x - F.col("v")) / h, 2))).alias("k"))
    dens = contrib.groupBy("i").agg(F.sum("k").alias("_sum")).withColumn("_s", st)
    norm = F.lit(1.0) / (n.cast("double") * h * F.lit(math.sqrt(2 * math.pi)))
    return dens.select(F.col("i").cast("int").alias("i"), x.alias("x"), (F.col("_sum") * norm).alias("density"))


def box_stats(df: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    """Per group: n, interpolated quartiles, whiskers (most extreme values within
    1.5 IQR of the quartiles) and the number of values beyond the whiskers.

    Works on a (group, value, count) histogram built with partial aggregation;
    the second pass that finds whiskers reads that histogram, not the rows.
    """
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*groups, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_w")))
    q = hist.groupBy(*groups).agg(
        F.sum("_w").alias("n"),
        F.percentile(F.col("_v"), [0.25, 0.5, 0.75], F.col("_w")).alias("_q"),
    ).select(*groups, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*groups, "n", "q1", "median", "q3",
                      (F.col("q1") - 1.5 * iqr).alias("_lof"), (F.col("q3") + 1.5 * iqr).alias("_hif"))
    v = F.col("_v")
    wh = hist.join(fences, list(groups)).groupBy(*groups).agg(
        F.min(F.when(v >= F.col("_lof"), v)).alias("lo_whisker"),
        F.max(F.when(v <= F.col("_hif"), v)).alias("hi_whisker"),
        F.sum(F.when((v < F.col("_lof")) | (v > F.col("_hif")), F.col("_w")).otherwise(0)).alias("outliers"),
    )
    return fences.join(wh, list(groups)).select(
        *groups, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
        "lo_whisker", "hi_whisker", F.col("outliers").cast("long").alias("outliers"))


def outlier_rows(df: DataFrame, value: str, tolerance: float = 1e-6) -> DataFrame:
    """Rows whose ``value`` lies more than 1.5 IQR beyond the quartiles, with ``side`` 'low' or 'high'.

    Quartiles are interpolated over all rows, from a histogram of the distinct values; values
    within ``tolerance`` of a limit are not outliers.
    """
    v = F.col(value).cast("double")
    hist = df.where(v.isNotNull()).groupBy(v.alias("_v")).agg(F.count("*").alias("_w"))
    q1, q3 = hist.agg(F.percentile("_v", [0.25, 0.75], F.col("_w"))).first()[0] or (None, None)
    reach = 1.5 * (q3 - q1) + tolerance if q1 is not None else None
    side = F.when(v < F.lit(None if reach is None else q1 - reach), "low").when(v > F.lit(None if reach is None else q3 + reach), "high")
    return df.withColumn("side", side).where("side IS NOT NULL")


def hexbin_counts(df: DataFrame, x: str, y: str, gridsize: int = 30) -> DataFrame:
    """Counts of (x, y) points in hexagonal cells, as a plotting hexbin does.

    ``gridsize`` hexagons across x and ``int(gridsize / sqrt(3))`` up y; two
    offset lattices, each point going to the nearer centre by ``dx^2 + 3 dy^2``
    in cell units. Only non-empty cells are returned, with their centres.
    """
    nx = gridsize
    ny = int(nx / math.sqrt(3))
    pts = df.select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())
    st = pts.agg(F.struct(F.min("_x").alias("x0"), F.max("_x").alias("x1"),
                          F.min("_y").alias("y0"), F.max("_y").alias("y1")).alias("s")).scalar()
    pts = pts.withColumn("_s", st)
    x0, x1, y0, y1 = (F.col(f"_s.{k}") for k in ("x0", "x1", "y0", "y1"))
    px, py = F.lit(1e-9) * (x1 - x0), F.lit(1e-9) * (y1 - y0)
    xmin, xmax = F.when(x0 == x1, x0 - 0.1).otherwise(x0 - px), F.when(x0 == x1, x1 + 0.1).otherwise(x1 + px)
    ymin, ymax = F.when(y0 == y1, y0 - 0.1).otherwise(y0 - py), F.when(y0 == y1, y1 + 0.1).otherwise(y1 + py)
    sx, sy = (xmax - xmin) / F.lit(float(nx)), (ymax - ymin) / F.lit(float(ny))
    gx, gy = (F.col("_x") - xmin) / sx, (F.col("_y") - ymin) / sy
    ix1, iy1 = F.rint(gx), F.rint(gy)
    ix2, iy2 = F.floor(gx), F.floor(gy)
    d1 = F.pow(gx - ix1, 2) + 3.0 * F.pow(gy - iy1, 2)
    d2 = F.pow(gx - ix2 - 0.5, 2) + 3.0 * F.pow(gy - iy2 - 0.5, 2)
    first = d1 < d2
    cells = pts.select(
        "_s",
        F.when(first, 1).otherwise(2).alias("lattice"),
        F.when(first, ix1).otherwise(ix2).cast("int").alias("ix"),
        F.when(first, iy1).otherwise(iy2).cast("int").alias("iy"),
    )
    counts = cells.groupBy("lattice", "ix", "iy").agg(F.count(F.lit(1)).alias("n"), F.first("_s").alias("_s"))
    off = F.when(F.col("lattice") == 2, 0.5).otherwise(0.0)
    return counts.select(
        "lattice", "ix", "iy",
        (xmin + (F.col("ix") + off) * sx).alias("x_center"),
        (ymin + (F.col("iy") + off) * sy).alias("y_center"),
        "n",
    )


def approx_quantiles(df: DataFrame, value: str, groups: Sequence[str], probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Per group: n and approximate quantiles (rank error about 1/accuracy), mergeable sketches."""
    vals = df.where(F.col(value).isNotNull())
    q = F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy)
    res = vals.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return res.select(*groups, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def numeric_columns(df: DataFrame, kinds=(T.DoubleType,)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]
