"""Server usage and headroom from the nested server inventory.

The inventory has one row per server with the tasks it runs nested as an
array.  Usage is summed inside each row with higher-order array functions, so
computing the headroom needs no explode and no shuffle of task rows; the only
shuffle removes copied inventory rows, after the arrays have been reduced to
a handful of numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERVER_COLUMNS = ["pool_id", "server_seq", "server_id", "cpu_capacity", "memory_capacity"]
HEADROOM_COLUMNS = SERVER_COLUMNS + ["n_tasks", "cpu_used", "memory_used", "cpu_free", "memory_free"]
LEDGER_COLUMNS = ["pool_id", "server_id", "slot", "task_id", "cpu_required", "memory_required"]


def _zero():
    return F.lit(0).cast("bigint")


def _array_sum(field: str):
    """Sum of the non-null ``field`` of the running tasks; 0 for none."""
    return F.coalesce(
        F.aggregate(F.col("tasks"), _zero(), lambda acc, t: acc + F.coalesce(t[field], _zero())),
        _zero(),
    )


def _count_tasks():
    """Length of the task list, 0 for a null one whatever ``size`` makes of null in this session."""
    return F.when(F.col("tasks").isNull(), 0).otherwise(F.size("tasks")).cast("bigint")


def unique_servers(inventory: DataFrame) -> DataFrame:
    """One inventory row per ``server_id``; rows sharing an id are copies."""
    return inventory.dropDuplicates(["server_id"])


def server_usage(inventory: DataFrame) -> DataFrame:
    """Per server: running task count and summed CPU and memory demand.

    Idle servers (null or empty list) count 0; null demands count 0.
    """
    per_row = inventory.select(
        *SERVER_COLUMNS,
        _count_tasks().alias("n_tasks"),
        _array_sum("cpu_required").alias("cpu_used"),
        _array_sum("memory_required").alias("memory_used"),
    )
    # Reduce the arrays first, then drop copies: the shuffle carries numbers only.
    return per_row.dropDuplicates(["server_id"])


def headroom(inventory: DataFrame) -> DataFrame:
    """The headroom table: usage plus free CPU and memory, never clamped.

    Free capacity is null when the capacity is null and negative when the
    server is overcommitted; such a server refuses even zero demand.
    """
    u = server_usage(inventory)
    return u.select(
        *SERVER_COLUMNS, "n_tasks", "cpu_used", "memory_used",
        (F.col("cpu_capacity") - F.col("cpu_used")).alias("cpu_free"),
        (F.col("memory_capacity") - F.col("memory_used")).alias("memory_free"),
    )


def headroom_from_ledger(servers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Headroom of ``servers`` given a flat running-task ledger.

    The ledger is aggregated per server first (partial aggregation, so a
    server with very many tasks does not land whole in one task), then joined
    to the servers; ledger rows of unknown servers are ignored.
    """
    totals = ledger.groupBy("pool_id", "server_id").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.coalesce(F.sum("cpu_required"), _zero()).alias("cpu_used"),
        F.coalesce(F.sum("memory_required"), _zero()).alias("memory_used"),
    )
    joined = servers.select(*SERVER_COLUMNS).join(totals, on=["pool_id", "server_id"], how="left")
    return joined.select(
        *SERVER_COLUMNS,
        F.coalesce("n_tasks", _zero()).alias("n_tasks"),
        F.coalesce("cpu_used", _zero()).alias("cpu_used"),
        F.coalesce("memory_used", _zero()).alias("memory_used"),
    ).select(
        *HEADROOM_COLUMNS[:-2],
        (F.col("cpu_capacity") - F.col("cpu_used")).alias("cpu_free"),
        (F.col("memory_capacity") - F.col("memory_used")).alias("memory_free"),
    )


def added_load(tasks: DataFrame) -> DataFrame:
    """Per server, the number and summed demand of the tasks that name it in ``server_id``."""
    return tasks.where(F.col("server_id").isNotNull()).groupBy("pool_id", "server_id").agg(
        F.count(F.lit(1)).alias("added_tasks"), F.sum("cpu_required").alias("added_cpu"), F.sum("memory_required").alias("added_memory"))


def with_load(room: DataFrame, added: DataFrame) -> DataFrame:
    """The headroom once each server also runs what ``added_load`` found for it."""
    joined = room.join(added.select("pool_id", "server_id", "added_tasks", "added_cpu", "added_memory"), ["pool_id", "server_id"], "left")
    n, cpu, memory = (F.col(old) + F.coalesce(new, _zero()) for old, new in (
        ("n_tasks", "added_tasks"), ("cpu_used", "added_cpu"), ("memory_used", "added_memory")))
    return joined.select(
        *SERVER_COLUMNS, n.alias("n_tasks"), cpu.alias("cpu_used"), memory.alias("memory_used"),
        (F.col("cpu_capacity") - cpu).alias("cpu_free"), (F.col("memory_capacity") - memory).alias("memory_free"))


def unnest_servers(inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten the inventory into (servers, ledger).

    ``servers`` has one row per server, idle ones included.  The ledger has
    one row per running task, ``slot`` its 0-based position in the server's
    list, nulls kept; idle servers add no ledger row.
    """
    unique = unique_servers(inventory)
    servers = unique.select(*SERVER_COLUMNS)
    ledger = unique.select("pool_id", "server_id", F.posexplode("tasks").alias("slot", "t")).select(
        "pool_id", "server_id", F.col("slot").cast("bigint").alias("slot"),
        F.col("t.task_id").alias("task_id"), F.col("t.cpu_required").alias("cpu_required"),
        F.col("t.memory_required").alias("memory_required"),
    )
    return servers, ledger


def idle_servers(inventory: DataFrame) -> DataFrame:
    """Servers whose task list is null or empty."""
    return inventory.where(_count_tasks() == 0).select(*SERVER_COLUMNS).dropDuplicates(["server_id"])


def overcommitted_servers(room: DataFrame) -> DataFrame:
    """Servers with negative free CPU or memory (a null free value is not negative)."""
    return room.where((F.col("cpu_free") < 0) | (F.col("memory_free") < 0)).select(
        "pool_id", "server_id", "cpu_capacity", "memory_capacity", "cpu_used", "memory_used",
        "cpu_free", "memory_free",
    )


def least_loaded_server(room: DataFrame) -> DataFrame:
    """Per pool, the server with the least absolute CPU in use, ties to lowest ``server_seq``.

    ``min_by`` is a partial aggregate, so a pool with many servers is reduced
    on the map side before the shuffle.
    """
    best = room.groupBy("pool_id").agg(
        F.min_by(F.struct("server_id", "server_seq", "cpu_used"), F.struct("cpu_used", "server_seq")).alias("b")
    )
    return best.select("pool_id", "b.server_id", "b.server_seq", "b.cpu_used")


def pool_balance(backlog: DataFrame, room: DataFrame) -> DataFrame:
    """Per pool, pending demand against fleet capacity, usage and headroom.

    Both sides are aggregated per pool before the (full outer) join, so the
    join moves one row per pool.
    """
    demand = backlog.groupBy("pool_id").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.sum("cpu_required").alias("cpu_demand"),
        F.sum("memory_required").alias("memory_demand"),
    )
    fleet = room.groupBy("pool_id").agg(
        F.count(F.lit(1)).alias("n_servers"),
        F.sum("cpu_capacity").alias("cpu_capacity"),
        F.sum("memory_capacity").alias("memory_capacity"),
        F.sum("cpu_used").alias("cpu_used"),
        F.sum("memory_used").alias("memory_used"),
        F.sum("cpu_free").alias("cpu_free"),
        F.sum("memory_free").alias("memory_free"),
        F.count(F.when((F.col("cpu_free") < 0) | (F.col("memory_free") < 0), 1)).alias("n_overcommitted"),
    )
    out = demand.join(fleet, on="pool_id", how="full_outer")
    cols = ["n_tasks", "cpu_demand", "memory_demand", "n_servers", "cpu_capacity", "memory_capacity",
            "cpu_used", "memory_used", "cpu_free", "memory_free", "n_overcommitted"]
    return out.select("pool_id", *[F.coalesce(F.col(c), _zero()).cast("bigint").alias(c) for c in cols])
