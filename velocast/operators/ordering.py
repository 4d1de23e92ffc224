"""Order-dependent operators: dense row ids, top-k, reindexing by labels.

Spark rows have no order, so every operator here takes explicit ordering
columns that must make the order unique (file position is the usual
tie-breaker).
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.operators.joins import broadcast_if_small
from velocast.session import ensure_checkpoint_dir, materialize

_LOCAL_BITS = 33  # monotonically_increasing_id: partition index << 33 | row in partition
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def assign_row_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    out: str = "row_id",
    partitions: int | None = None,
) -> DataFrame:
    """Dense 0-based position of every row in the order given by ``order``.

    Distributed, never a single-task window: rows are range-partitioned on the
    ordering and sorted within each range; a per-row id records (range, index
    in range); the result is checkpointed so that both passes below see the
    same physical layout; per-range row counts (one row per range) are turned
    into offsets and broadcast. ``order`` must be unique for a deterministic
    numbering.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _cols(order)
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ensure_checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(out, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)))
        .drop("_mid", "_part", "_off")
    )


def fold_columns(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(``df`` with the numbers ``_key`` and ``_kind`` in place of ``columns``, the table of those columns by ``_kind``).

    Long rows whose texts repeat, such as a counter's names and place, become short ones before they
    are sorted or shuffled; :func:`unfold_columns` undoes it. ``_kind`` stands for a combination of values
    and follows their order, missing ones first. ``_key`` stands for the value of the first column, in
    its order, and is null where that is.
    """
    found = materialize(df.select(*columns).distinct())
    numbered = assign_row_ids(found, [F.col(c).asc_nulls_first() for c in columns], "_kind", 1 + found.count() // 100_000)
    key = F.when(F.col(columns[0]).isNotNull(), F.min("_kind").over(Window.partitionBy(columns[0])))
    kinds = materialize(numbered.withColumn("_key", key))
    known = kinds.select("_kind", "_key", *[F.col(c).alias(f"_is_{c}") for c in columns])
    same = functools.reduce(operator.and_, [F.col(c).eqNullSafe(F.col(f"_is_{c}")) for c in columns])
    folded = df.join(broadcast_if_small(known), same).drop(*columns, *[f"_is_{c}" for c in columns])
    return folded, kinds.drop("_key")


def unfold_columns(folded: DataFrame, kinds: DataFrame) -> DataFrame:
    """``folded`` with the columns of ``kinds`` again."""
    return folded.join(broadcast_if_small(kinds), "_kind").drop("_kind", "_key")


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[str | Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition; the rank window runs over those k rows.
    """
    keys = _cols(order)
    head = df.orderBy(*keys).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*keys)).cast("int"))


def reindex_by_labels(
    df: DataFrame,
    label_col: str,
    labels: Sequence[str],
    position_col: str = "position",
) -> DataFrame:
    """Rows in the order of ``labels``; a label absent from ``df`` gives a row of nulls.

    ``df`` must hold at most one row per label (typically an aggregate).
    """
    spark = df.sparkSession
    grid = spark.range(len(labels)).select(
        F.col("id").cast("int").alias(position_col),
        F.element_at(F.array(*[F.lit(x) for x in labels]), (F.col("id") + 1).cast("int")).alias(label_col),
    )
    return grid.join(df, label_col, "left")


def sort_rows(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Global sort with missing values last (range-partitioned, not one task)."""
    return df.orderBy(*_cols(order))


def preview_rows(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """First ``n`` rows in a stated order."""
    return df.orderBy(*_cols(order)).limit(n)
