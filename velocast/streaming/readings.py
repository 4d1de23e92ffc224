"""Structured Streaming jobs over arriving reading files.

Readings arrive as Parquet files in a landing folder, in any order, late and
re-sent ones included. Each job runs ``readStream`` -> transformations ->
``foreachBatch`` and keeps its progress in a checkpoint folder, so a stopped
job resumes from the last committed micro-batch.

The clean readings are one table with a row per counter and hour. A batch
merges with the months that it touches: the merged months are first written
aside, then swapped in, so a batch that was stopped half-way is repeated
without loss or doubles. Running aggregates are merge-on-read: every batch
overwrites its own ``batch=<id>`` folder and readers take the latest per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velocast.functions import calendar as cal
from velocast.operators.clean import keep_largest_per_key
from velocast.session import exists, is_complete, is_file
from velocast.sources import ingest, tables


def reading_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw readings from Parquet files appearing in ``landing_dir`` (or from that one file).

    By default a batch takes in all files that wait, since each merge writes the months anew that it touches.
    """
    tables.use_utc(spark)
    reader = spark.readStream.schema(tables.COUNTER_HOURS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, landing_dir):  # streams watch folders
        landing_dir, name = landing_dir.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    raw = reader.parquet(landing_dir)
    return tables._normalise(raw, [f.name for f in tables.COUNTER_HOURS.fields])


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merge_batch(batch: DataFrame, batch_id: int, table_path: str, staging_path: str) -> None:
    """Fold clean readings into the months of the table that they belong to; the largest count of a key wins."""
    spark, staged = batch.sparkSession, f"{staging_path}/batch={batch_id}"
    if not exists(spark, table_path):  # nothing to merge with; what a stopped write leaves is merged when the batch is repeated
        ingest.write_counter_hours(batch, table_path)
        return
    if not is_complete(spark, staged):
        arrived = f"{staging_path}/arrived={batch_id}"
        ingest.write_counter_hours(batch, arrived)
        new = spark.read.schema(ingest.CLEAN_COUNTER_SCHEMA).parquet(arrived)
        months = [r[0] for r in new.select("month").distinct().collect()]
        old = spark.read.schema(ingest.CLEAN_COUNTER_SCHEMA).parquet(table_path).where(F.col("month").isin(months))
        values = [c for c in ingest.CLEAN_COUNTER_COLUMNS if c not in ("counter_id", "date")]
        best = keep_largest_per_key(new.unionByName(old), ["counter_id", "date"], "bike_count", values)
        ingest.write_counter_hours(ingest.gather_months(best.select(*ingest.CLEAN_COUNTER_COLUMNS)), staged)
    ready = spark.read.schema(ingest.CLEAN_COUNTER_SCHEMA).parquet(staged)
    ready.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(table_path)


def start_ingest(stream: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Upsert arriving readings into the clean table (one row per counter and hour)."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        clean, bad = ingest.split_counter_hours(batch)
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        merge_batch(clean, batch_id, table_path, f"{checkpoint}-staging")

    return _run(stream, upsert, checkpoint, available_now)


def start_running_aggregate(stream: DataFrame, keys: list, aggs: list, table_path: str,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running aggregate per key (update mode); each batch writes the keys it changed.

    No watermark: the key space here (site x day, counter x week) is a
    calendar-bounded dimension, and a watermark would drop late rows.
    """
    agg = stream.groupBy(*keys).agg(*aggs)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{table_path}/batch={batch_id}")

    writer = (agg.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest(spark: SparkSession, table_path: str, keys: list, values: list) -> DataFrame:
    """Per key, the values written by the latest batch (running aggregates only grow newer)."""
    parts = spark.read.parquet(table_path)
    latest = parts.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def daily_site_totals_stream(stream: DataFrame, table_path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    keyed = stream.withColumn("day", F.to_date("date"))
    return start_running_aggregate(
        keyed, ["site_id", "day"],
        [F.sum("bike_count").alias("total"), F.count(F.lit(1)).alias("n_rows")],
        table_path, checkpoint, available_now)


def weekly_counter_means_stream(stream: DataFrame, table_path: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    keyed = stream.withColumn("week_end", cal.week_end("date"))
    return start_running_aggregate(
        keyed, ["counter_id", "week_end"], [F.avg("bike_count").alias("mean_count")],
        table_path, checkpoint, available_now)
