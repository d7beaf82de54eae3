"""Passes over a pool in which every step depends on the ones before.

``by_pool`` brings a pool's servers and tasks together with one shuffle, sorts
them within partitions (the sort spills) and hands each pool to a study: a
generator that gets the pool's servers as a table and its tasks as a stream of
batches in their order.  A task holds one pool's servers and one batch of tasks,
whatever the length of the backlog.  Pools run in parallel.  Where a pool's work
falls into independent parts, further ``keys`` deal them out.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The code that runs in tasks ships with them, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Study = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterable[dict]]


def _runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[tuple, int, pa.RecordBatch]]:
    """Rows of one key and one kind that lie side by side, batch by batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in (*keys, "_kind")]
        new = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
        starts = [0, *(np.flatnonzero(new) + 1).tolist()]
        for a, b in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield tuple(c[a] for c in columns[:-1]), int(columns[-1][a]), batch.slice(a, b - a)


def by_pool(servers: DataFrame, tasks: DataFrame, study: Study, schema: str, server_order: Sequence[str | Column], task_order: Sequence[str | Column],
            keys: Sequence[str] = ("pool_id",)) -> DataFrame:
    """Run ``study`` on every pool (every value of ``keys``, which are never null) and return its rows.

    The study yields dicts with a list or array for each column of ``schema``.
    Both orders are ascending, nulls first.  Columns that only one side has are
    null on the other.
    """
    first = servers.select("*", F.lit(0).alias("_kind"), F.struct(*server_order).alias("_server_order"))
    then = tasks.select("*", F.lit(1).alias("_kind"), F.struct(*task_order).alias("_task_order"))
    rows = first.unionByName(then, allowMissingColumns=True).repartition(*keys).sortWithinPartitions(*keys, "_kind", "_server_order", "_task_order")
    result = T.StructType.fromDDL(schema)
    fields = _arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pool in groupby(_runs(batches, keys), key=itemgetter(0)):
            head, stream, empty = [], iter(()), None
            for _, kind, part in pool:
                if kind:
                    empty, stream = part.schema, chain([part], (more for _, _, more in pool))
                    break
                head.append(part)
            for found in study(pa.Table.from_batches(head, None if head else empty), stream):
                yield pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) for f in fields], schema=fields)

    return rows.drop("_server_order", "_task_order").mapInArrow(run, result)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def without_copies(stream: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The stream with the first of neighbouring rows that are equal in ``column``, an integer that is never null."""
    last = None
    for rows in stream:
        values = rows.column(column).to_numpy()
        new = np.concatenate([[last is None or values[0] != last], values[1:] != values[:-1]])
        last = values[-1]
        yield rows if new.all() else rows.filter(pa.array(new))


def demands(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CPU and memory that each task asks for, and whether both are known."""
    columns = [rows.column(c) for c in ("cpu_required", "memory_required")]
    cpu, memory = (c.fill_null(0).to_numpy().astype(np.int64, copy=False) for c in columns)
    return cpu, memory, columns[0].is_valid().to_numpy(zero_copy_only=False) & columns[1].is_valid().to_numpy(zero_copy_only=False)
