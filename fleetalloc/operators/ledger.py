"""The running-task ledger and the decision log.

The ledger is the flat form of the inventory: one row per running task with
its server and 0-based ``slot``.  Accepting a placement appends to it with no
capacity or duplicate check.  The decision log is what an earlier placement
run wrote: one row per decision, ``server_id`` null for a rejection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetalloc.operators.allocation import audit_messages, result_pairs
from fleetalloc.operators.capacity import LEDGER_COLUMNS, SERVER_COLUMNS, unique_servers
from fleetalloc.operators.ranking import rank_within
from fleetalloc.schemas import TASK_ELEMENT


def accepted(decisions: DataFrame) -> DataFrame:
    """Decisions that placed a task."""
    return decisions.where(F.col("server_id").isNotNull())


def assign_tasks(ledger: DataFrame, decisions: DataFrame) -> DataFrame:
    """The whole new ledger: every old row, plus one row per accepted decision.

    New slots continue per ``(pool_id, server_id)`` from the largest existing
    slot (or start at 0), in ascending decision ``seq``.  Servers unknown to
    the inventory are accepted too.  Slots are numbered with the skew-safe
    ranking, so one busy server does not land whole in one task.
    """
    last = ledger.groupBy("pool_id", "server_id").agg(F.max("slot").alias("_last_slot"))
    ranked = rank_within(accepted(decisions), ["pool_id", "server_id"], [], "seq")
    added = ranked.join(last, on=["pool_id", "server_id"], how="left").select(
        "pool_id", "server_id",
        (F.coalesce(F.col("_last_slot"), F.lit(-1)) + F.col("position")).alias("slot"),
        "task_id", "cpu_required", "memory_required",
    )
    return ledger.select(*LEDGER_COLUMNS).unionByName(added)


def placed_as_decisions(allocations: DataFrame) -> DataFrame:
    """Allocation rows in the shape of decisions, ready for ``assign_tasks``."""
    return allocations.select("pool_id", "seq", "task_id", "cpu_required", "memory_required", "server_id")


def inventory_update(inventory: DataFrame, decisions: DataFrame) -> DataFrame:
    """The nested inventory with each server's accepted decisions appended in ``seq`` order.

    Decisions naming servers not in the inventory change nothing.  A null list
    stays null when nothing is added; otherwise it counts as empty.
    """
    servers = unique_servers(inventory)
    keys = servers.select("pool_id", "server_id")
    add = accepted(decisions).join(keys, on=["pool_id", "server_id"], how="left_semi")
    appended = add.groupBy("pool_id", "server_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "task_id", "cpu_required", "memory_required"))).alias("_add")
    ).select(
        "pool_id", "server_id",
        F.transform("_add", lambda e: F.struct(
            e["task_id"].alias("task_id"), e["cpu_required"].alias("cpu_required"),
            e["memory_required"].alias("memory_required"),
        )).cast(f"array<{TASK_ELEMENT}>").alias("_add"),
    )
    j = servers.join(appended, on=["pool_id", "server_id"], how="left")
    tasks = F.when(F.col("_add").isNull(), F.col("tasks")).otherwise(
        F.concat(F.coalesce(F.col("tasks"), F.array().cast(f"array<{TASK_ELEMENT}>")), F.col("_add"))
    )
    return j.select("server_seq", "pool_id", "server_id", "cpu_capacity", "memory_capacity", tasks.alias("tasks"))


def latest_outcome(rows: DataFrame) -> DataFrame:
    """Per ``(pool_id, task_id)``: the outcome of the row with the greatest ``seq``.

    A rejection that comes last wins over an earlier placement, as a result
    map that is overwritten per id keeps it.  Ids are compared exactly.
    """
    return rows.groupBy("pool_id", "task_id").agg(
        F.max(F.struct("seq", "server_id")).alias("_last"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("n_decisions"),
    ).select("pool_id", "task_id", F.col("_last.server_id").alias("server_id"),
             "first_seq", "last_seq", "n_decisions")


def allocation_map(decisions: DataFrame) -> DataFrame:
    """The result map of the decision log: latest decision per task id and pool."""
    return latest_outcome(decisions)


def allocation_map_upsert(old_map: DataFrame, run_map: DataFrame) -> DataFrame:
    """Merge a run's result map into an older map by ``(pool_id, task_id)``.

    The run's outcome replaces the old one (a rejection too) and is marked
    ``'run'``; keys only in the old map are kept and marked ``'log'``.
    """
    o = old_map.select("pool_id", "task_id", F.col("server_id").alias("_old"))
    n = run_map.select("pool_id", "task_id", F.col("server_id").alias("_new"), F.lit(True).alias("_in_run"))
    j = o.join(n, on=["pool_id", "task_id"], how="full_outer")
    in_run = F.col("_in_run").isNotNull()
    return j.select(
        "pool_id", "task_id",
        F.when(in_run, F.col("_new")).otherwise(F.col("_old")).alias("server_id"),
        F.when(in_run, F.lit("run")).otherwise(F.lit("log")).alias("source"),
    )


def allocation_report(decisions: DataFrame) -> DataFrame:
    """One audit row per logged decision with its result and message texts."""
    return audit_messages(result_pairs(decisions)).select("pool_id", "seq", "task_id", "server_id", "result", "message")


__all__ = [
    "SERVER_COLUMNS", "accepted", "allocation_map", "allocation_map_upsert", "allocation_report",
    "assign_tasks", "inventory_update", "latest_outcome", "placed_as_decisions",
]
