"""Output files: the prediction submission."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.operators.ordering import assign_row_ids

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("Id", T.LongType(), False),
    T.StructField("log_bike_count", T.DoubleType(), True),
])


def number_predictions(pred: DataFrame, order: Sequence[str], value: str = "log_bike_count") -> DataFrame:
    """(Id, value) with Id the dense 0-based rank in ``order``."""
    return assign_row_ids(pred, order, out="Id").select(
        F.col("Id").cast("long"), F.col(value).cast("double").alias("log_bike_count"))


def write_submission(numbered: DataFrame, path: str) -> None:
    """One CSV file with header ``Id,log_bike_count`` and no index column, sorted by Id.

    Only the final two-column file is written by a single task, because the format asks for one
    file. The partitions of :func:`number_predictions` follow each other in the order of Id, so
    that task passes them on one after another and holds none of them.
    """
    numbered.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUBMISSION_SCHEMA).option("header", True).csv(path)
