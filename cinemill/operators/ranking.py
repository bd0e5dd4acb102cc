"""Sorting, top-k and ranking.

* ``top_k`` sorts and limits: Spark plans it as ``TakeOrderedAndProject``, where every task
  keeps only its k best rows.
* ``top_k_within`` keeps the k best rows of each group.  The row-number filter becomes a
  ``WindowGroupLimit`` that also runs before the shuffle, so a hot group sends at most k rows
  per map task.
* ``rank_within`` numbers every row of every group.  A plain window would sort each group in
  one task, so a group holding a third of the data would sit in one task.  Instead the rows
  are range-partitioned on (group, order): a large group is cut across many partitions, each
  partition numbers its rows locally, and a small table of per-partition counts supplies the
  offset of each piece.  The numbered runs are checkpointed once, so the offsets and the
  rows read the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemill.session import checkpointed

PART = "_rk_part"
POS = "_rk_pos"
_FIRST = "_rk_first"
_COUNT = "_rk_count"
_BEFORE = "_rk_before"


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (all if fewer), optionally numbered 1..k."""
    out = df.orderBy(*order).limit(k)
    if rank_col is None:
        return out
    # The window sees at most k rows, so a single partition is fine here.
    return out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_within(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def sorted_runs(df: DataFrame, order: Sequence[Column], fixed: bool = True) -> DataFrame:
    """Range-partition ``df`` on ``order`` and sort each partition.

    Adds the partition index and each row's 0-based position inside its partition.  The
    position comes from ``monotonically_increasing_id``, which counts rows in the order the
    sort emits them, so no further shuffle is needed.

    With ``fixed`` the partition count is the session's shuffle partition count, which
    adaptive execution leaves alone, so every branch of a plan that reads these runs sees
    the same partition indices.  Callers that save the runs before reading them twice pass
    ``fixed=False`` and let adaptive execution merge small partitions (large ones, such as
    the pieces of a hot key, stay apart).
    """
    if fixed:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ranged = df.repartitionByRange(parts, *order)
    else:
        ranged = df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.withColumn(PART, F.spark_partition_id()).withColumn(POS, local)


def rank_within(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], rank_col: str, rank_type: str = "int"
) -> DataFrame:
    """Number the rows of each group 1, 2, 3, ... by ``order``, with no gaps or shared ranks.

    Rows tied on every ordering value take consecutive ranks in either order.  Works for
    any group size: see the module notes.  With no ``groups`` this numbers the whole table.
    """
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    # Saved once so that the piece counts and the rows agree on partitions and positions.
    runs = checkpointed(sorted_runs(df, keys, fixed=False))
    pieces = runs.groupBy(PART, *groups).agg(
        F.min(POS).alias(_FIRST), F.count(F.lit(1)).alias(_COUNT)
    )
    earlier = Window.partitionBy(*groups).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn(_BEFORE, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)))
    on = runs[PART] == offsets[PART]
    for g in groups:
        on = on & runs[g].eqNullSafe(offsets[g])
    ranked = runs.join(offsets, on, "inner").select(
        runs["*"],
        (offsets[_BEFORE] + runs[POS] - offsets[_FIRST] + F.lit(1)).cast(rank_type).alias(rank_col),
    )
    return ranked.drop(PART, POS)


def positions(df: DataFrame, order: Sequence[Column], pos_col: str) -> DataFrame:
    """Number all rows 1..N by ``order`` without moving the table into one task."""
    return rank_within(df, [], order, pos_col, "long")
