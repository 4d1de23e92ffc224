"""Data-quality reports over counter readings: broken counters and spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators import timeseries
from velocast.operators.ordering import fold_columns, unfold_columns
from velocast.session import new_version, table_dir
from velocast.sources import tables
from velocast.sources.ingest import normalise_nfc

# A counter reporting zero for at least this many consecutive hours is taken as broken.
MIN_ZERO_RUN_HOURS = 24
# Spike fence: third quartile plus this many interquartile ranges (Tukey's far-out fence).
SPIKE_IQR_FACTOR = 3.0


def hourly_counts(readings: DataFrame) -> DataFrame:
    """One count per (counter_id, hour): repeats collapse and re-sent corrections
    resolve to the largest count; hours whose counts are all null are dropped."""
    return (readings.where(F.col("bike_count").isNotNull() & F.col("counter_id").isNotNull()
                           & F.col("date").isNotNull())
            .groupBy("counter_id", "date").agg(F.max("bike_count").alias("bike_count")))


def spike_fences(counts: DataFrame, factor: float = SPIKE_IQR_FACTOR) -> DataFrame:
    """Per counter and hour of day: quartiles q1, q3 of the count (linear
    interpolation) and fence = q3 + factor * (q3 - q1).

    Hourly counts follow a strong daily cycle, so each hour is compared with
    the same counter's readings at that hour of day. The exact percentile keeps
    one entry per distinct count and counts are whole numbers, so a group's
    buffer stays small however long the series.
    """
    q = counts.groupBy("counter_id", F.hour("date").alias("hour")).agg(
        F.percentile("bike_count", [0.25, 0.75]).alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return q.select("counter_id", "hour", q1.alias("q1"), q3.alias("q3"),
                    (q3 + F.lit(factor) * (q3 - q1)).alias("fence"))


def anomalies(counts: DataFrame, min_zero_hours: int = MIN_ZERO_RUN_HOURS,
              factor: float = SPIKE_IQR_FACTOR) -> DataFrame:
    """Zero runs of at least ``min_zero_hours`` hours and spike runs, per counter.

    A run is a stretch of the counter's readings, in time order, with the same
    kind; an hour with no reading does not end it. ``hours`` counts the
    readings in the run. Spikes are readings above their hour-of-day fence when
    that hour's interquartile range is positive (a flat hour, e.g. always zero
    at night, has no meaningful fence); ``fence`` is the lowest fence crossed
    in the run. Adjacent spike hours form one event.
    """
    fences = spike_fences(counts, factor)
    flagged = counts.withColumn("hour", F.hour("date")).join(fences, ["counter_id", "hour"])
    spike = (F.col("q3") > F.col("q1")) & (F.col("bike_count") > F.col("fence"))
    flagged = flagged.withColumns({
        "kind": F.when(F.col("bike_count") == 0, F.lit("zero_run")).when(spike, F.lit("spike")),
        "_fence": F.when(spike, F.col("fence")),
    })
    runs = timeseries.label_runs(flagged, "date", ["counter_id"], "kind", "bike_count", extra={
        "fence": F.min("_fence")})
    runs = runs.withColumnRenamed("rows", "hours")
    runs = runs.where((F.col("kind") == "spike") | (F.col("hours") >= min_zero_hours))
    return runs.select("counter_id", "kind", "start", "end", "hours", "peak", "fence")


def counter_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counter: runs of zero counts lasting a day or more (a broken counter)
    and runs of hours above the counter's robust spike fence.

    Columns: counter_id, kind ('zero_run' or 'spike'), start, end, hours
    (readings in the run), peak (largest count in the run) and fence (spike threshold; null for zero runs).
    """
    readings = tables.counter_hours(spark, tables_dir, ["counter_id", "date", "bike_count"])
    return anomalies(hourly_counts(readings))


COMMON_RULES = ["off_hour", "repeated", "site_mismatch", "before_installation", "name_conflict"]
OWN_RULES = {"counter_hours": ["no_count", "label_mismatch"], "counter_hours_test": ["no_history"]}


def broken_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of both reading tables with ``source`` and the array ``broken`` of rules that each breaks."""
    keep = ["counter_id", "counter_name", "site_id", "date", "counter_installation_date"]
    both = [tables.counter_hours(spark, tables_dir, [*keep, "bike_count", "log_bike_count"]).withColumn("source", F.lit("counter_hours")),
            tables.counter_hours_test(spark, tables_dir, keep).withColumn("source", F.lit("counter_hours_test"))]
    rows = both[0].unionByName(both[1], allowMissingColumns=True)
    # Per counter: names that differ in more than their Unicode form, and whether it has any history.
    names = normalise_nfc(rows.select("counter_id", "counter_name", "source").distinct(), "counter_name")
    counters = names.groupBy("counter_id").agg((F.count_distinct("counter_name") > 1).alias("conflict"),
                                               F.max(F.col("source") == "counter_hours").alias("history"))
    short, kinds = fold_columns(rows, [c for c in keep if c != "date"])
    copies = short.groupBy("source", "_key", "date").agg(F.count("*").alias("copies")).where("copies > 1")
    count, label = F.col("bike_count"), F.col("log_bike_count")
    readings = F.col("source") == "counter_hours"
    tests = {
        "off_hour": F.col("date") != F.date_trunc("hour", "date"),
        "repeated": F.col("copies").isNotNull(),
        "site_mismatch": ~F.startswith("counter_id", F.concat(F.col("site_id").cast("string"), F.lit("-"))),
        "before_installation": F.col("date") < F.col("counter_installation_date"),
        "name_conflict": F.col("conflict"),
        "no_count": readings & (count.isNull() | (count < 0)),
        "label_mismatch": readings & (count >= 0) & (label.isNull() | (F.abs(label - F.log1p(count)) > 1e-9)),
        "no_history": ~readings & ~F.col("history"),
    }
    marks = F.array_compact(F.array(*[F.when(t, F.lit(name)) for name, t in tests.items()]))
    joined = unfold_columns(short.join(copies, ["source", "_key", "date"], "left"), kinds.join(counters, "counter_id", "left"))
    return joined.select("source", *keep, "bike_count", "log_bike_count", marks.alias("broken"))


def audit_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows checked and rows broken per table and rule; broken rows are written to the ``audit_quarantine`` table."""
    marked = broken_rules(spark, tables_dir)
    path = new_version(table_dir(spark, "audit_quarantine", tables.table_path(tables_dir, "counter_hours")))
    marked.where(F.size("broken") > 0).write.parquet(path)
    broken = spark.read.parquet(path).select("source", F.explode("broken").alias("rule")).groupBy("source", "rule").agg(F.count("*").alias("broken"))
    sizes = {"counter_hours": tables.counter_hours(spark, tables_dir, ["counter_id"]).count(),
             "counter_hours_test": tables.counter_hours_test(spark, tables_dir, ["counter_id"]).count()}
    rules = spark.createDataFrame([(s, r, n) for s, n in sizes.items() for r in COMMON_RULES + OWN_RULES[s]], "source string, rule string, checked bigint")
    return rules.join(broken, ["source", "rule"], "left").na.fill(0, ["broken"])


# Reference SQL (DuckDB, tables as views under their names) for result checks.
COUNTER_ANOMALIES_SQL = """
WITH counts AS (
    SELECT counter_id, date, max(bike_count) AS bike_count FROM counter_hours
    WHERE counter_id IS NOT NULL AND date IS NOT NULL AND bike_count IS NOT NULL AND NOT isnan(bike_count)
    GROUP BY counter_id, date
), fences AS (
    SELECT counter_id, hour(date) AS hour, quantile_cont(bike_count, 0.25) AS q1,
           quantile_cont(bike_count, 0.75) AS q3
    FROM counts GROUP BY counter_id, hour(date)
), flagged AS (
    SELECT c.counter_id, c.date, c.bike_count,
           CASE WHEN c.bike_count = 0 THEN 'zero_run'
                WHEN f.q3 > f.q1 AND c.bike_count > f.q3 + 3.0 * (f.q3 - f.q1) THEN 'spike' END AS kind,
           CASE WHEN f.q3 > f.q1 AND c.bike_count > f.q3 + 3.0 * (f.q3 - f.q1)
                THEN f.q3 + 3.0 * (f.q3 - f.q1) END AS crossed
    FROM counts c JOIN fences f ON c.counter_id = f.counter_id AND hour(c.date) = f.hour
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY counter_id ORDER BY date)
              - row_number() OVER (PARTITION BY counter_id, kind ORDER BY date) AS island
    FROM flagged
)
SELECT counter_id, kind, min(date) AS start, max(date) AS "end", count(*) AS hours,
       max(bike_count) AS peak, min(crossed) AS fence
FROM islands WHERE kind IS NOT NULL
GROUP BY counter_id, kind, island
HAVING kind = 'spike' OR count(*) >= 24
"""

AUDIT_READINGS_SQL = """
WITH b AS (
  SELECT 'counter_hours' AS source, counter_id, counter_name, site_id, date, counter_installation_date AS built, bike_count AS c, log_bike_count AS y FROM counter_hours
  UNION ALL SELECT 'counter_hours_test', counter_id, counter_name, site_id, date, counter_installation_date, NULL, NULL FROM counter_hours_test),
k AS (SELECT counter_id FROM b GROUP BY 1 HAVING count(DISTINCT nfc_normalize(counter_name)) > 1),
r AS (SELECT *, count(*) OVER (PARTITION BY source, counter_id, date) AS copies FROM b)
SELECT source, unnest(['off_hour', 'repeated', 'site_mismatch', 'before_installation', 'name_conflict']) AS rule, count(*) AS checked, unnest([
  count(*) FILTER (WHERE date <> date_trunc('hour', date)), count(*) FILTER (WHERE copies > 1),
  count(*) FILTER (WHERE NOT starts_with(counter_id, site_id || '-')), count(*) FILTER (WHERE date < built),
  count(*) FILTER (WHERE counter_id IN (SELECT counter_id FROM k))]) AS broken FROM r GROUP BY source
UNION ALL
SELECT 'counter_hours', unnest(['no_count', 'label_mismatch']), count(*), unnest([count(*) FILTER (WHERE c IS NULL OR c < 0),
  count(*) FILTER (WHERE c >= 0 AND (y IS NULL OR abs(y - ln(1 + c)) > 1e-9))]) FROM r WHERE source = 'counter_hours'
UNION ALL
SELECT 'counter_hours_test', 'no_history', count(*), count(*) FILTER (WHERE counter_id NOT IN (SELECT counter_id FROM counter_hours)) FROM counter_hours_test
"""
