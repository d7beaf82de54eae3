"""Positions in an order, per group or over a whole table.

``rank_within`` numbers rows 1, 2, 3, ... inside each group by a total order,
like ``row_number()`` over ``Window.partitionBy(group).orderBy(...)``, but it
never sends one group to one task.  A plain window would: one pool may hold a
third of all rows.

The table is range-partitioned by group, keys and tie-break, sorted within its
partitions and written with a running number.  In that order a group is one run
of rows in each partition it reaches, so all that has to be summed up over
partitions is the length of these runs: about one row per partition and group,
however many distinct keys there are.  A row's position is its place in the run
plus the length of the group's earlier runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetalloc.session import stage

# Direction names accepted for sort keys.
DIRECTIONS = ("asc_nulls_last", "asc_nulls_first", "desc_nulls_last", "desc_nulls_first")

# monotonically_increasing_id has the partition in the bits from here on, and the row's place below.
PARTITION_BITS = 33


def run_offsets(placed: DataFrame, group: Sequence[str]) -> DataFrame:
    """For each partition and group of the sorted table, what to add to ``_place`` to get the position."""
    runs = placed.groupBy(F.shiftright("_place", PARTITION_BITS).alias("_part"), *[F.col(g).alias(f"_of_{g}") for g in group]).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*[f"_of_{g}" for g in group]).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    return runs.withColumn("_offset", before + 1 - F.col("_first")).drop("_first", "_n")


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    keys: Sequence[tuple[str, str]],
    tiebreak: str,
    tiebreak_desc: bool = False,
    name: str = "position",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``group``.

    ``keys`` are ``(column, direction)`` pairs, direction one of
    ``DIRECTIONS``; ``tiebreak`` is a column unique within a group that orders
    rows with equal keys (descending when ``tiebreak_desc``).  With an empty
    ``group`` the position runs over the whole table.
    """
    for _, d in keys:
        if d not in DIRECTIONS:
            raise ValueError(f"unknown direction {d!r}")
    order = [F.col(g).asc() for g in group] + [getattr(F.col(c), d)() for c, d in keys]
    order.append(F.col(tiebreak).desc() if tiebreak_desc else F.col(tiebreak).asc())
    placed = stage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_place", F.monotonically_increasing_id()), "ranking")
    # Written as well, so that Spark knows the size of this small table and need not shuffle the rows to join it.
    offsets = stage(run_offsets(placed, group), "ranking-offsets")
    same = F.shiftright("_place", PARTITION_BITS) == F.col("_part")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return placed.join(offsets, same).select(*df.columns, (F.col("_place") + F.col("_offset")).alias(name))
