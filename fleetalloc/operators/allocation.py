"""Capacity-constrained placement of each pool's backlog, in order.

Placement depends on order: every accepted task changes what the next one
sees, so a join plus an argmin cannot express it.  The plan is

1. union the pool's servers (kind 0, by ``server_seq``) and tasks (kind 1, by
   the chosen order) into one frame,
2. hash-shuffle on ``pool_id`` once and sort within each partition by
   ``(pool_id, kind, order)``; the sort spills, so a huge pool costs disk, not
   memory,
3. walk each partition with ``mapInArrow``: when a new pool starts its servers
   arrive first and form the fleet, then its tasks stream through the
   placement kernel batch by batch.

Pools are independent, so they spread over all executors; inside one pool the
order is the semantics and cannot be split without changing the answer.  The
Python side never holds more than one Arrow batch plus one pool's fleet.

Only a filter on ``pool_id`` may move across placement: removing any other
task frees capacity for later ones.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetalloc.operators import placement
from fleetalloc.operators.placement import POLICIES, Fleet

# The executor-side code (this module's closures and the kernel) travels with
# the task by value, so executors need only PySpark and PyArrow, not this
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(placement)

ALLOCATION_COLUMNS = ["pool_id", "seq", "task_id", "cpu_required", "memory_required", "server_id"]

_SERVER_STATE = ["server_id", "cpu_free", "memory_free", "cpu_used"]


def _np(batch: pa.RecordBatch, name: str) -> tuple:
    """Values (nulls as 0) and validity of an integer column, as NumPy arrays."""
    col = batch.column(name)
    values = pc.fill_null(col, 0).to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    return values, col.is_valid().to_numpy(zero_copy_only=False)


def _placer(policies: Sequence[str], task_columns: Sequence[str], out_schema: pa.Schema, skip_copies: bool = False,
            with_position: bool = False):
    task_columns = list(task_columns)
    policies = list(policies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = None
        fleets = None
        last_seq = None
        placed_in_pool = 0
        ids: list = []
        cpu_free: list = []
        mem_free: list = []
        cpu_used: list = []
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            pools = batch.column("pool_id").to_numpy(zero_copy_only=False)
            kinds = batch.column("_kind").to_numpy(zero_copy_only=False)
            seqs = batch.column("seq").to_numpy(zero_copy_only=False) if skip_copies else None
            tc, tc_ok = _np(batch, "cpu_required")
            tm, tm_ok = _np(batch, "memory_required")
            # Runs of rows of one pool and one kind, in batch order.
            cuts = np.flatnonzero((pools[1:] != pools[:-1]) | (kinds[1:] != kinds[:-1])) + 1
            bounds = [0, *cuts.tolist(), n]
            emit = np.zeros(n, dtype=bool)
            chosen: list = [[] for _ in policies]
            positions: list = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                if pools[a] != pool:
                    pool = pools[a]
                    fleets = None
                    last_seq = None
                    placed_in_pool = 0
                    ids, cpu_free, mem_free, cpu_used = [], [], [], []
                if kinds[a] == 0:
                    # Servers of the pool; one with unknown free capacity never fits.
                    s_ids = batch.column("server_id").slice(a, b - a).to_pylist()
                    cf, cf_ok = _np(batch.slice(a, b - a), "cpu_free")
                    mf, mf_ok = _np(batch.slice(a, b - a), "memory_free")
                    cu, _ = _np(batch.slice(a, b - a), "cpu_used")
                    for i in np.flatnonzero(cf_ok & mf_ok).tolist():
                        ids.append(s_ids[i])
                        cpu_free.append(int(cf[i]))
                        mem_free.append(int(mf[i]))
                        cpu_used.append(int(cu[i]))
                    fleets = None
                    continue
                rows = np.arange(a, b)
                if skip_copies:
                    # Copies of one record share pool and seq, so they arrive
                    # next to each other: place the first, drop the rest.
                    seg = seqs[a:b]
                    prev = np.concatenate(([last_seq if last_seq is not None else seg[0] - 1], seg[:-1]))
                    rows = rows[seg != prev]
                    last_seq = seg[-1]
                emit[rows] = True
                positions.extend(range(placed_in_pool + 1, placed_in_pool + 1 + len(rows)))
                placed_in_pool += len(rows)
                if fleets is None:
                    fleets = [Fleet(p, ids, cpu_free, mem_free, cpu_used) for p in policies]
                known = tc_ok[rows] & tm_ok[rows]
                for k, fleet in enumerate(fleets):
                    picks = fleet.place_run(tc[rows], tm[rows], known)
                    chosen[k].extend(fleet.ids[j] if j >= 0 else None for j in picks)
            if not chosen[0]:
                continue
            tasks = batch.filter(pa.array(emit))
            arrays = [tasks.column(c) for c in task_columns]
            if with_position:
                arrays.append(pa.array(positions, type=pa.int64()))
            arrays += [pa.array(c, type=pa.string()) for c in chosen]
            yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)

    return run


def allocate(
    tasks: DataFrame,
    room: DataFrame,
    policy: str,
    order: str = "seq",
    keep: Sequence[str] = (),
    skip_copies: bool = False,
    sort: Sequence[tuple[str, str]] | None = None,
    position: str | None = None,
) -> DataFrame:
    """Place every task of ``tasks`` on a server of ``room`` under one policy.

    See ``allocate_policies``; the chosen server is in ``server_id``.
    """
    return allocate_policies(tasks, room, {"server_id": policy}, order, keep, skip_copies, sort, position)


def allocate_policies(
    tasks: DataFrame,
    room: DataFrame,
    outputs: dict[str, str],
    order: str = "seq",
    keep: Sequence[str] = (),
    skip_copies: bool = False,
    sort: Sequence[tuple[str, str]] | None = None,
    position: str | None = None,
) -> DataFrame:
    """Place every task of ``tasks`` on a server of ``room`` (the headroom table).

    ``outputs`` maps an output column to a policy; several policies run side
    by side on their own copy of the fleet in the same pass.  Within a pool
    tasks are taken by ascending ``order`` (unique per pool), or by ``sort``:
    ``(column, direction)`` pairs as in ``ranking.DIRECTIONS`` whose last
    column is unique within a pool, e.g. ``[("priority", "desc_nulls_last"),
    ("seq", "desc_nulls_last")]``.  The placement's own sort then does the
    ranking, so no separate ranking pass is needed.

    Returns one row per task: ``pool_id, seq, task_id, cpu_required,
    memory_required`` and ``keep`` columns, then ``position`` when named (the
    1-based place of the task in its pool's run order), then one server
    column per policy (null when rejected).  Tasks of pools without servers
    and tasks with a null demand are rejected; a null ``pool_id`` must be
    removed before.

    With ``skip_copies`` the input may still hold exact copies of a record
    (same pool and ``seq``, hence the same sort position): only the first is
    placed and output.  That lets a job place raw records without a separate
    de-duplicating shuffle, since the placement shuffle already brings copies
    together.
    """
    for p in outputs.values():
        if p not in POLICIES:
            raise ValueError(f"unknown policy {p!r}")
    sort = list(sort) if sort else [(order, "asc_nulls_last")]
    task_columns = list(dict.fromkeys(["pool_id", "seq", "task_id", "cpu_required", "memory_required", *keep]))
    keys = [F.col(c).alias(f"_k{i}") for i, (c, _) in enumerate(sort)]
    tsel = tasks.select(*task_columns, F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_sord"), *keys)
    ssel = room.select(
        "pool_id", F.lit(0).alias("_kind"), F.col("server_seq").cast("bigint").alias("_sord"), *_SERVER_STATE
    )
    both = tsel.unionByName(ssel, allowMissingColumns=True)
    task_fields = [tasks.schema[c] for c in task_columns]
    pos_field = [T.StructField(position, T.LongType(), True)] if position else []
    out_struct = T.StructType(task_fields + pos_field + [T.StructField(c, T.StringType(), True) for c in outputs])
    out_arrow = pa.schema([pa.field(f.name, _arrow_type(f.dataType), True) for f in out_struct.fields])
    # Servers (kind 0) come first in server_seq order, then tasks in run order.
    order_by = [F.col("pool_id"), F.col("_kind"), F.col("_sord")] + [
        getattr(F.col(f"_k{i}"), d)() for i, (_, d) in enumerate(sort)
    ]
    staged = both.repartition("pool_id").sortWithinPartitions(*order_by)
    placer = _placer(list(outputs.values()), task_columns, out_arrow, skip_copies, position is not None)
    return staged.mapInArrow(placer, out_struct)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dt)


def audit_messages(allocations: DataFrame) -> DataFrame:
    """The best-fit run's console line per decision."""
    return allocations.withColumn(
        "message",
        F.when(
            F.col("server_id").isNotNull(),
            F.concat(F.lit("Task "), F.coalesce("task_id", F.lit("")), F.lit(" -> Server "), F.col("server_id")),
        ).otherwise(F.concat(F.lit("Task "), F.coalesce("task_id", F.lit("")), F.lit(" -> No server available"))),
    )


def result_pairs(allocations: DataFrame) -> DataFrame:
    """The least-loaded result text: the server id, or ``'No Server Available'``."""
    return allocations.withColumn("result", F.coalesce(F.col("server_id"), F.lit("No Server Available")))
