"""Ingestion and streams over made-up readings: dirty text, empty results, stops and restarts."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from velocast import session
from velocast.plans import ingestion, profiling, streams
from velocast.sources import ingest, sinks, tables


def reading(counter: str, day: str, count: float | None, site_name: str = "Quai", site: int = 1):
    return (counter, "Quai N-S", site, site_name, count, datetime.fromisoformat(day), None, "48.8,2.3", "t1", 48.8, 2.3, None)


def write(spark, rows, path: str, parts: int = 1, mode: str = "overwrite") -> None:
    spark.createDataFrame(rows, tables.COUNTER_HOURS).repartition(parts).write.mode(mode).parquet(path)


def counts(df) -> dict:
    return {(r.counter_id, r.date.isoformat()): r.bike_count for r in df.collect()}


def test_white_space_of_every_kind_is_removed(spark, tmp_path):
    write(spark, [reading("1-1", "2021-03-01", 4.0, "\t  Quai  Est \n")], f"{tmp_path}/counter_hours.parquet")
    assert [r.site_name for r in ingestion.ingest_counter_hours(spark, str(tmp_path)).collect()] == ["Quai  Est"]


def test_readings_are_cleaned_without_moving_their_texts(spark):
    rows = [reading("1-1", "2021-03-01", 4.0, "Quai A"), reading("1-1", "2021-03-01", 4.0, " Quai B "), reading("1-1", "2021-03-01", 3.0, "Quai C")]
    clean, _ = ingest.split_counter_hours(spark.createDataFrame(rows, tables.COUNTER_HOURS).withColumn("date", F.col("date").cast("timestamp")))
    assert "hashpartitioning(counter_id" not in clean._jdf.queryExecution().toString()
    assert [(r.counter_id, r.site_name, r.bike_count) for r in clean.collect()] == [("1-1", "Quai A", 4.0)]


def test_all_files_that_wait_are_merged_at_once(spark, tmp_path):
    write(spark, [reading("1-1", f"2021-03-01T{h % 24:02d}:00:00", float(h)) for h in range(80)], f"{tmp_path}/counter_hours.parquet", parts=80)
    got = streams.stream_ingest_counter_hours(spark, str(tmp_path))
    assert sorted(r.bike_count for r in got.collect()) == [float(h) for h in range(56, 80)]
    quarantine = streams._folders(spark, str(tmp_path), "readings", "quarantine")[0]
    assert os.listdir(quarantine.removeprefix("file:")) == ["batch=0"]


def test_all_rows_quarantined_gives_an_empty_table(spark, tmp_path):
    write(spark, [reading("1-1", "2021-03-01", None), reading("1-1", "2021-03-02", -1.0)], f"{tmp_path}/counter_hours.parquet")
    assert ingestion.ingest_counter_hours(spark, str(tmp_path)).count() == 0


def test_a_stopped_run_is_never_seen(spark, tmp_path, monkeypatch):
    source = f"{tmp_path}/counter_hours.parquet"
    write(spark, [reading("1-1", "2021-03-01", 4.0), reading("1-1", "2021-04-01", 5.0)], source)
    folder = session.table_dir(spark, "counter_hours_clean", source)
    first = ingestion.ingest_counter_hours(spark, str(tmp_path))
    done = session.current_version(spark, folder)
    partial = session.new_version(folder)
    write(spark, [reading("9-9", "2021-03-01", 1.0)], f"{partial}/month=2021-03")  # a run that was stopped before its commit
    assert session.current_version(spark, folder) == done
    again = ingestion.ingest_counter_hours(spark, str(tmp_path))
    assert session.current_version(spark, folder) not in (done, partial)
    assert counts(first) == counts(again) == counts(ingest.read_clean_counter_hours(spark, session.current_version(spark, folder)))


def test_stream_upserts_late_and_corrected_rows_after_a_restart(spark, tmp_path):
    source = f"{tmp_path}/counter_hours.parquet"
    write(spark, [reading("1-1", f"2021-03-{d:02d}", float(d)) for d in range(1, 20)] + [reading("1-1", "2021-05-01", 7.0)], source, parts=3)
    assert streams.stream_ingest_counter_hours(spark, str(tmp_path)).count() == 20
    late = [reading("1-1", "2021-03-05", 50.0), reading("1-1", "2021-03-06", 1.0), reading("2-1", "2021-02-01", 3.0), reading("2-1", "2021-02-02", None)]
    write(spark, late, source, parts=2, mode="append")
    got = counts(streams.stream_ingest_counter_hours(spark, str(tmp_path)))
    assert len(got) == 21
    assert got["1-1", "2021-03-05T00:00:00"] == 50 and got["1-1", "2021-03-06T00:00:00"] == 6 and got["2-1", "2021-02-01T00:00:00"] == 3
    assert got == counts(ingestion.ingest_counter_hours(spark, str(tmp_path)))
    assert counts(streams.stream_ingest_counter_hours(spark, str(tmp_path))) == got  # nothing new has arrived


def test_a_batch_stopped_between_staging_and_swap_is_repeated(spark, tmp_path):
    from velocast.streaming import readings

    clean = lambda rows: ingest.split_counter_hours(tables._normalise(
        spark.createDataFrame(rows, tables.COUNTER_HOURS), [f.name for f in tables.COUNTER_HOURS.fields]))[0]
    table, staging = f"{tmp_path}/table", f"{tmp_path}/staging"
    readings.merge_batch(clean([reading("1-1", "2021-03-01", 4.0)]), 0, table, staging)
    for _ in range(2):
        readings.merge_batch(clean([reading("1-1", "2021-03-02", 5.0)]), 1, table, staging)
    assert len(counts(ingest.read_clean_counter_hours(spark, table))) == 2


def test_streamed_totals_of_a_folder_table(spark, tmp_path):
    write(spark, [reading("1-1", f"2021-03-01T{h:02d}:00:00", 2.0) for h in range(10)], f"{tmp_path}/counter_hours.parquet", parts=4)
    assert [(r.total, r.n_rows) for r in streams.stream_daily_site_totals(spark, str(tmp_path)).collect()] == [(20.0, 10)]
    assert [r.mean_count for r in streams.stream_weekly_counter_means(spark, str(tmp_path)).collect()] == [2.0]


def test_holiday_effect_keeps_sites_without_weekday_readings(spark, tmp_path):
    rows = [reading("1-1", "2021-07-14T08:00:00", 10.0), reading("1-1", "2021-07-15T08:00:00", 40.0), reading("2-1", "2021-07-17T08:00:00", 9.0, site=2)]
    write(spark, rows, f"{tmp_path}/counter_hours.parquet")
    got = {r.site_id: (r.holiday_mean, r.workday_mean, r.ratio) for r in profiling.holiday_effect(spark, str(tmp_path)).collect()}
    assert got == {1: (10.0, 40.0, 0.25), 2: (None, None, None)}


def test_the_submission_file_is_written_without_sorting_it_again(spark, tmp_path):
    numbered = spark.range(0, 1000, 1, 5).select(F.col("id").alias("Id"), F.lit(0.5).alias("log_bike_count"))
    spark.sparkContext.setJobGroup("submission", "writes one file")
    sinks.write_submission(numbered, f"{tmp_path}/out")
    tracker = spark.sparkContext.statusTracker()
    assert [len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup("submission")] == [1]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    (file,) = tmp_path.glob("out/*.csv")
    assert file.read_text().split() == ["Id,log_bike_count", *[f"{i},0.5" for i in range(1000)]]
