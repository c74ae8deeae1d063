"""Exact 1-based numbering of rows in a sort order, without a single task.

``row_number()`` over an unpartitioned window moves every row into one task,
and a window partitioned by a large group does the same for that group.
``number_rows`` first stores its input.  With
groups, it counts their rows; those up to ``max_group_rows`` rows are numbered
with an ordinary partitioned window (one task holds at most that many rows of
a group).  Larger groups, and input without groups, are range-partitioned on ``(group, order)``, sorted
within each partition and stored again, so the partition index and
position of every row are fixed; a small table of ``(group, partition) -> row
count`` then gives each partition's offset within its group, and the number is
offset plus position.  Work is spread over all partitions even when one group
(one query, one tie) holds most rows; the only collected-together data is one
row per group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.session import stored


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Largest group numbered by a partitioned window; bigger groups are split
# over many tasks by range partitioning.
MAX_GROUP_ROWS = 1_000_000


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    group_by: Sequence[str] = (),
    name: str = "rank",
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``name`` (bigint, 1..n per group) following ``order_by`` within ``group_by``.

    ``order_by`` must be a total order within each group (end it with a unique
    column) so the numbering is unique and reproducible.
    """
    df = stored(df, "unnumbered")
    if not group_by:
        return _range_numbers(df, order_by, group_by, name)
    sizes = df.groupBy(*group_by).agg(F.count(F.lit(1)).alias("_size"))
    large = sizes.where(F.col("_size") > max_group_rows).select(
        *[F.col(g).alias(f"_large_{i}") for i, g in enumerate(group_by)]
    )
    if not large.limit(1).collect():
        return _window_numbers(df, order_by, group_by, name)
    cond = [F.col(g).eqNullSafe(F.col(f"_large_{i}")) for i, g in enumerate(group_by)]
    big = df.join(large, cond, "left_semi")
    small = df.join(large, cond, "left_anti")
    return _window_numbers(small, order_by, group_by, name).unionByName(_range_numbers(big, order_by, group_by, name))


def _window_numbers(df: DataFrame, order_by: Sequence[Column], group_by: Sequence[str], name: str) -> DataFrame:
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def _range_numbers(df: DataFrame, order_by: Sequence[Column], group_by: Sequence[str], name: str) -> DataFrame:
    group_cols = [F.col(g) for g in group_by]
    sort_keys = [*(c.asc_nulls_first() for c in group_cols), *order_by]
    arranged = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    arranged = stored(arranged, "arranged")
    spans = arranged.groupBy(*group_by, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group_by, "_part"]
    spans = spans.select(
        *[F.col(k).alias(f"_span_{i}") for i, k in enumerate(keys)],
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_span_{i}")) for i, k in enumerate(keys)]
    number = (F.col("_shift") + F.col("_pos") + F.lit(1)).cast("bigint")
    return arranged.join(spans, cond, "inner").select(*df.columns, number.alias(name))


def top_rows(df: DataFrame, order_by: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, numbered 1..k.

    A partial top-k runs in every task before the few survivors are merged,
    so only ``k`` rows per task move.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    best = df.orderBy(*order_by).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("bigint"))
