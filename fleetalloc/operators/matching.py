"""Which servers could take which tasks on a fixed headroom snapshot.

A task fits a server when both are in the same pool and
``cpu_free >= cpu_required`` and ``memory_free >= memory_required``, all four
values non-null; equality fits.  Nothing here consumes capacity: each task is
tested alone against the unchanged snapshot.

The candidate queries (best fit, least loaded, counts) do not join every task
with every server of its pool.  Demands repeat a lot, so they first reduce the
backlog to its distinct ``(pool_id, cpu_required, memory_required)`` triples,
match those against the servers, and join the small answer back.  The join is
an equi-join on ``pool_id`` with the fit test as a residual condition, never a
Cartesian product; adaptive execution broadcasts the server side only when its
measured size is under the broadcast threshold and splits skewed pools.
The full list of pairs is always joined by sorting, for the order of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEMAND = ["pool_id", "cpu_required", "memory_required"]


def fits(task_cpu: Column, task_mem: Column, cpu_free: Column, mem_free: Column) -> Column:
    """The fit test; null when any value is null, which filters and joins treat as false."""
    return (cpu_free >= task_cpu) & (mem_free >= task_mem)


def _servers(room: DataFrame) -> DataFrame:
    return room.select(
        F.col("pool_id").alias("s_pool"), "server_id", "server_seq", "cpu_free", "memory_free", "cpu_used",
    ).where(F.col("cpu_free").isNotNull() & F.col("memory_free").isNotNull())


def _feasible(left: DataFrame, room: DataFrame, how: str = "inner") -> DataFrame:
    s = _servers(room)
    cond = (F.col("pool_id") == F.col("s_pool")) & fits(
        F.col("cpu_required"), F.col("memory_required"), F.col("cpu_free"), F.col("memory_free")
    )
    return left.join(s, cond, how).drop("s_pool")


def available_servers(backlog: DataFrame, room: DataFrame) -> DataFrame:
    """Every (task, server) pair of one pool where the task fits the server.

    There are many times more pairs than tasks.  A sort-merge join returns them
    pool by pool, so the same few servers come again and again and a columnar
    file packs them tightly.  A broadcast join would leave the pools mixed:
    its files are several times as large, and more so the larger the fleet.
    """
    t = backlog.select("pool_id", "seq", "task_id", "cpu_required", "memory_required")
    return _feasible(t.hint("merge"), room).select(
        "pool_id", "seq", "task_id", "cpu_required", "memory_required",
        "server_id", "server_seq", "cpu_free", "memory_free",
    )


def _distinct_demands(backlog: DataFrame) -> DataFrame:
    return backlog.select(*DEMAND).where(
        F.col("pool_id").isNotNull() & F.col("cpu_required").isNotNull() & F.col("memory_required").isNotNull()
    ).distinct()


def demand_candidates(backlog: DataFrame, room: DataFrame) -> DataFrame:
    """Per distinct demand of a pool: best-fit server, least-loaded server, fit count.

    Best fit: least ``cpu_free - cpu_required`` (memory only filters), ties to
    the lowest ``server_seq``.  Least loaded: least absolute ``cpu_used`` among
    the fitting servers, ties to the lowest ``server_seq``.  Demands that fit
    nothing have no row.
    """
    pairs = _feasible(_distinct_demands(backlog), room)
    return pairs.groupBy(*DEMAND).agg(
        F.min_by(F.struct("server_id", "cpu_free"), F.struct("cpu_free", "server_seq")).alias("bf"),
        F.min_by(F.struct("server_id", "cpu_used"), F.struct("cpu_used", "server_seq")).alias("ll"),
        F.count(F.lit(1)).alias("n_fitting"),
    ).select(
        *DEMAND,
        F.col("bf.server_id").alias("bf_server_id"),
        (F.col("bf.cpu_free") - F.col("cpu_required")).alias("bf_cpu_left"),
        F.col("ll.server_id").alias("ll_server_id"),
        F.col("ll.cpu_used").alias("ll_cpu_used"),
        "n_fitting",
    )


def with_candidates(tasks: DataFrame, room: DataFrame, backlog: DataFrame | None = None) -> DataFrame:
    """``tasks`` with its demand's candidate columns; null/0 when nothing fits.

    Distinct demands are taken from ``backlog`` (default: ``tasks`` itself),
    so a ranked view of the backlog can be decorated without recomputing the
    ranking for the demand side.  The join key includes the demand columns,
    so a task with a null demand matches nothing, as it fits nothing.
    """
    return tasks.join(demand_candidates(tasks if backlog is None else backlog, room), on=DEMAND, how="left")


def best_fit_candidate(backlog: DataFrame, room: DataFrame) -> DataFrame:
    c = with_candidates(backlog, room)
    return c.select("pool_id", "seq", "task_id", "cpu_required", "memory_required",
                    F.col("bf_server_id").alias("server_id"), F.col("bf_cpu_left").alias("cpu_left"))


def least_loaded_candidate(backlog: DataFrame, room: DataFrame) -> DataFrame:
    c = with_candidates(backlog, room)
    return c.select("pool_id", "seq", "task_id", "cpu_required", "memory_required",
                    F.col("ll_server_id").alias("server_id"), F.col("ll_cpu_used").alias("cpu_used"))


def feasible_server_counts(backlog: DataFrame, room: DataFrame) -> DataFrame:
    """Per task: how many servers of its pool it fits, and how many servers the pool has."""
    pool_size = room.groupBy(F.col("pool_id")).agg(F.count(F.lit(1)).alias("n_pool_servers"))
    c = with_candidates(backlog, room).join(pool_size, on="pool_id", how="left")
    return c.select(
        "pool_id", "seq", "task_id",
        F.coalesce("n_fitting", F.lit(0)).cast("bigint").alias("n_fitting"),
        F.coalesce("n_pool_servers", F.lit(0)).cast("bigint").alias("n_pool_servers"),
    )


def unplaceable_tasks(backlog: DataFrame, room: DataFrame) -> DataFrame:
    """Tasks that fit no server of their pool: pools without servers and null demands included."""
    placeable = _feasible(_distinct_demands(backlog), room, how="left_semi")
    return backlog.join(placeable, on=DEMAND, how="left_anti").select(
        "pool_id", "seq", "task_id", "cpu_required", "memory_required", "priority", "deadline", "status",
    )


def can_allocate(decisions: DataFrame, room: DataFrame) -> DataFrame:
    """Whether each logged placement still fits its server's current headroom.

    Unknown servers, null demands, null or negative headroom give false.
    """
    placed = decisions.where(F.col("server_id").isNotNull())
    r = room.select("pool_id", "server_id", "cpu_free", "memory_free")
    j = placed.join(r, on=["pool_id", "server_id"], how="left")
    return j.select(
        "pool_id", "seq", "task_id", "server_id", "cpu_required", "memory_required", "cpu_free", "memory_free",
        F.coalesce(
            fits(F.col("cpu_required"), F.col("memory_required"), F.col("cpu_free"), F.col("memory_free")),
            F.lit(False),
        ).alias("fits"),
    )
