"""The task backlog: typing raw records, ranking, appending arrivals.

A backlog row is one pending task of one pool.  ``seq`` is its position in the
backlog and is the only order placement follows.  The priority and deadline
orders put equal keys in *reverse* backlog order, latest first: that is the
order a top-down merge sort gives when its merge takes the left item only on a
strict comparison, and it is the order these rankings promise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetalloc.operators.ranking import rank_within

BACKLOG_COLUMNS = [
    "pool_id", "seq", "task_id", "cpu_required", "memory_required",
    "priority", "deadline", "status", "arrived_at",
]


def ingest_tasks(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw task records into (backlog, quarantine).

    The backlog has one row per distinct ``seq`` among records with a pool:
    records sharing a ``seq`` are copies of one record and count once.  Every
    status becomes ``'pending'`` whatever the sender wrote; all other values,
    nulls, zero and negative demands included, pass through unchanged.  The
    quarantine keeps the records without a pool exactly as they came.
    """
    backlog = (
        records.where(F.col("pool_id").isNotNull())
        .dropDuplicates(["seq"])
        .withColumn("status", F.lit("pending"))
        .select(*BACKLOG_COLUMNS)
    )
    quarantine = records.where(F.col("pool_id").isNull())
    return backlog, quarantine


def sort_by_priority(tasks: DataFrame, group=("pool_id",), tiebreak: str = "seq") -> DataFrame:
    """Position by priority, highest first, nulls last, equal priorities latest first."""
    return rank_within(tasks, list(group), [("priority", "desc_nulls_last")], tiebreak,
                       tiebreak_desc=True)


def sort_by_deadline(tasks: DataFrame, group=("pool_id",), tiebreak: str = "seq") -> DataFrame:
    """Position by deadline, earliest first, nulls last, equal deadlines latest first.

    Deadlines are only compared, never with a clock.
    """
    return rank_within(tasks, list(group), [("deadline", "asc_nulls_last")], tiebreak,
                       tiebreak_desc=True)


def deadline_then_priority(tasks: DataFrame) -> DataFrame:
    """Chaining the deadline sort and then the priority sort.

    The second sort reverses the ties of the first, so the earlier key ends up
    inverted: priority descending (nulls last), then deadline descending with
    null deadlines first, then ``seq`` ascending.
    """
    return rank_within(
        tasks, ["pool_id"],
        [("priority", "desc_nulls_last"), ("deadline", "desc_nulls_first")],
        "seq", tiebreak_desc=False,
    )


def backlog_order(tasks: DataFrame, group=("pool_id",), tiebreak: str = "seq") -> DataFrame:
    """Position in plain backlog order (ascending ``tiebreak``) within each group."""
    return rank_within(tasks, list(group), [], tiebreak, tiebreak_desc=False)


def clean_arrivals(arrivals: DataFrame) -> DataFrame:
    """Arrivals with a pool, rows sharing an ``arrival_seq`` counted once."""
    return arrivals.where(F.col("pool_id").isNotNull()).dropDuplicates(["arrival_seq"])


def append_tasks(backlog: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add arrivals after each pool's backlog, continuing the pool's ``seq``.

    An arrival's ``seq`` is its pool's largest backlog ``seq`` (-1 when the pool
    has no backlog) plus its 1-based rank among the pool's arrivals by
    ``arrival_seq``.  Nothing is deduplicated by task id.  ``arrivals`` must
    already be clean (see ``clean_arrivals``).
    """
    last = backlog.groupBy("pool_id").agg(F.max("seq").alias("_last_seq"))
    ranked = backlog_order(arrivals, tiebreak="arrival_seq")
    added = (
        ranked.join(last, on="pool_id", how="left")
        .select(
            "pool_id",
            (F.coalesce(F.col("_last_seq"), F.lit(-1)) + F.col("position")).alias("seq"),
            "arrival_seq", "task_id", "cpu_required", "memory_required", "priority",
            "deadline", F.lit("pending").alias("status"),
        )
    )
    base = backlog.select(
        "pool_id", "seq", F.lit(None).cast("bigint").alias("arrival_seq"), "task_id",
        "cpu_required", "memory_required", "priority", "deadline", "status",
    )
    return base.unionByName(added)


def merge_ranked(left: DataFrame, right: DataFrame, key: str, direction: str) -> DataFrame:
    """Merge two backlogs ranked by ``key`` into one order per pool.

    Equal keys put the right side first, and each side keeps its own rank
    order (equal keys latest ``id`` first).  Inputs have ``pool_id``, ``id``,
    ``task_id`` and ``key``.
    """
    both = (
        left.select("pool_id", F.lit("left").alias("side"), "id", "task_id", key)
        .unionByName(right.select("pool_id", F.lit("right").alias("side"), "id", "task_id", key))
        .withColumn("_side_rank", F.when(F.col("side") == "right", 0).otherwise(1))
    )
    ranked = rank_within(both, ["pool_id"], [(key, direction), ("_side_rank", "asc_nulls_last")],
                         "id", tiebreak_desc=True)
    return ranked.select("pool_id", "side", "id", "task_id", key, "position")


def repeated_task_ids(backlog: DataFrame) -> DataFrame:
    """(pool, task id) pairs that occur in two or more backlog rows; ids compared exactly."""
    return (
        backlog.groupBy("pool_id", "task_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .where(F.col("n_rows") >= 2)
    )


def task_listing(backlog: DataFrame) -> DataFrame:
    """Rows labelled ``'<id> - Priority: <p>'``, numbered in backlog order per pool."""
    from fleetalloc.functions.text import priority_label

    ranked = backlog_order(backlog)
    return ranked.select("pool_id", "seq", "position", "task_id", "priority",
                         priority_label("task_id", "priority").alias("label"))
