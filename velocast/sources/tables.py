"""Typed reads of the counter, weather and case tables.

Each table is read with a declared schema (no inference), zone-less
timestamps become session-zone (UTC) timestamps, and floating NaN becomes SQL
NULL so that missing values behave the same everywhere. Optionally a row's
0-based position in the stored files is attached, which is what "file order"
means for operators that depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.operators.joins import broadcast_if_small
from velocast.session import use_utc

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COUNTER_HOURS = _schema(
    ("counter_id", S), ("counter_name", S), ("site_id", L), ("site_name", S),
    ("bike_count", D), ("date", TS), ("counter_installation_date", TS),
    ("coordinates", S), ("counter_technical_id", S), ("latitude", D),
    ("longitude", D), ("log_bike_count", D),
)

COUNTER_HOURS_TEST = _schema(
    ("counter_id", S), ("counter_name", S), ("site_id", L), ("site_name", S),
    ("date", TS), ("counter_installation_date", TS), ("coordinates", S),
    ("counter_technical_id", S), ("latitude", D), ("longitude", D),
)

# Synoptic report columns, in stored order; every one but the station and the
# time is a double measure.
WEATHER_MEASURES = [
    "pmer", "tend", "cod_tend", "dd", "ff", "t", "td", "u", "vv", "ww", "w1", "w2",
    "n", "nbas", "hbas", "cl", "cm", "ch", "pres", "niv_bar", "geop", "tend24",
    "tn12", "tn24", "tx12", "tx24", "tminsol", "sw", "tw", "raf10", "rafper", "per",
    "etat_sol", "ht_neige", "ssfrai", "perssfrai", "rr1", "rr3", "rr6", "rr12", "rr24",
]
WEATHER_OBS = _schema(("numer_sta", L), ("date", TS), *[(m, D) for m in WEATHER_MEASURES])

DAILY_CASES = _schema(
    ("dateRep", S), ("day", L), ("month", L), ("year", L), ("cases", L), ("deaths", L),
    ("countriesAndTerritories", S), ("geoId", S), ("countryterritoryCode", S),
    ("popData2019", L), ("continentExp", S), ("cumulative_14d_per_100k", D),
)

CASE_TOTALS = _schema(("date", TS), ("total_cas_confirmes", L))

SCHEMAS: dict[str, T.StructType] = {
    "counter_hours": COUNTER_HOURS,
    "counter_hours_test": COUNTER_HOURS_TEST,
    "weather_obs": WEATHER_OBS,
    "daily_cases": DAILY_CASES,
    "case_totals": CASE_TOTALS,
}

POSITION = "_pos"

# Tables that grow with the data; the rest are bounded (one station, one
# national series, a fixed set of countries).
FACT_TABLES = {"counter_hours", "counter_hours_test"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _normalise(df: DataFrame, keep: list[str]) -> DataFrame:
    cols: list[Column] = []
    types = {f.name: f for f in df.schema.fields}
    for name in keep:
        f = types[name]
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            c = c.cast("timestamp")
        elif isinstance(f.dataType, T.DoubleType):
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet scan with a declared schema; values untouched."""
    return spark.read.schema(schema).parquet(path)


def with_file_position(raw: DataFrame, name: str = POSITION) -> DataFrame:
    """Attach the 0-based position of each row in the stored files.

    Position = rows in the files sorted before this one + the row index within
    its file. With one file no shuffle or join is needed; with many, the
    per-file row counts form a table with one row per file, broadcast unless
    the file count exceeds the broadcast row limit.
    """
    tagged = raw.select(
        "*",
        F.col("_metadata.row_index").alias("_row_index"),
        F.col("_metadata.file_path").alias("_file_path"),
    )
    n_files = len(raw.inputFiles())
    if n_files <= 1:
        return tagged.withColumn(name, F.col("_row_index")).drop("_row_index", "_file_path")
    per_file = tagged.groupBy("_file_path").agg(F.count(F.lit(1)).alias("_n"))
    # The offsets table has one row per file; its window runs over that small table.
    from pyspark.sql import Window

    offsets = per_file.select(
        "_file_path",
        (F.sum("_n").over(Window.orderBy("_file_path").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna({"_offset": 0})
    return (
        tagged.join(broadcast_if_small(offsets, rows=n_files), "_file_path")
        .withColumn(name, F.col("_offset") + F.col("_row_index"))
        .drop("_row_index", "_file_path", "_offset")
    )


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    columns: list[str] | None = None,
    position: bool = False,
    spread: bool = False,
) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its declared schema.

    ``columns`` prunes the scan; ``position`` adds ``_pos``, the row's 0-based
    position in the stored files (file order). ``spread`` (for jobs with heavy
    per-row work before their first exchange) applies :func:`spread_scan`.
    """
    use_utc(spark)
    schema = SCHEMAS[name]
    raw = read_raw(spark, table_path(tables_dir, name), schema)
    keep = list(columns) if columns else [f.name for f in schema.fields]
    if position:
        raw = with_file_position(raw)
        keep = keep + [POSITION]
    out = _normalise(raw, keep)
    return spread_scan(out) if spread and name in FACT_TABLES else out


def spread_scan(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per task slot.

    A fact table stored as a few large, highly compressed files splits only at
    row-group boundaries, which can leave a whole scan in one or two tasks.
    When the scan has fewer partitions than the session's default parallelism
    the rows are dealt out round-robin; a scan over many files already has
    enough splits and is returned as it is, with no extra exchange.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def counter_hours(spark, tables_dir, columns=None, position=False, spread=False) -> DataFrame:
    return read_table(spark, tables_dir, "counter_hours", columns, position, spread)


def counter_hours_test(spark, tables_dir, columns=None, position=False, spread=False) -> DataFrame:
    return read_table(spark, tables_dir, "counter_hours_test", columns, position, spread)


def weather_obs(spark, tables_dir, columns=None, position=False) -> DataFrame:
    return read_table(spark, tables_dir, "weather_obs", columns, position)


def daily_cases(spark, tables_dir, columns=None, position=False) -> DataFrame:
    return read_table(spark, tables_dir, "daily_cases", columns, position)


def case_totals(spark, tables_dir, columns=None, position=False) -> DataFrame:
    return read_table(spark, tables_dir, "case_totals", columns, position)


# Zone-less text form of timestamps in CSV files.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headed CSV; with ``schema`` no inference pass is made. Empty fields are null,
    zone-less timestamps become session-zone timestamps and NaN becomes null."""
    use_utc(spark)
    reader = (spark.read.option("header", True).option("nullValue", "")
              .option("timestampNTZFormat", CSV_TIME_FORMAT).option("timestampFormat", CSV_TIME_FORMAT))
    if schema is None:
        raw = reader.option("inferSchema", True).csv(path)
    else:
        raw = reader.schema(schema).csv(path)
    return _normalise(raw, raw.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, one file per partition, replacing ``path``."""
    (df.write.mode("overwrite").option("header", True).option("timestampFormat", CSV_TIME_FORMAT)
     .option("timestampNTZFormat", CSV_TIME_FORMAT).csv(path))
