"""Near-duplicate embeddings by sorted projection passes.

Each pass gives a vector one bit for each of 63 random planes: the side it lies
on.  Sorted by these bits as one number, similar vectors tend to lie close
together, so each vector is compared with its next neighbours in this order
only.  A pass misses a pair when an early plane separates it.  As many passes
run, with other planes, as it takes to find a pair at the threshold with the
wanted probability.  The links of all passes together give the groups.

Equal vectors are compared once.  How many links a vector has is counted within
its group.  Vectors so near the group's centre that any two of them must be
linked are only counted; the others are compared with the whole group, in parts
of bounded size, without a row for each pair.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetalloc.llm.components import components
from fleetalloc.operators.ranking import rank_within
from fleetalloc.session import stage

# The code that runs in tasks ships with them, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLANES = 63
# A vector is compared with so many next ones; a task holds BLOCK vectors at once.
WINDOW, BLOCK = 64, 1024
# Vectors of a group that are compared at once when links are counted.
PART = 2048
# Angles are rounded; a pair this close to a bound is compared.
MARGIN = 1e-6


def units(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    values = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)  # else the squares of very large or small entries are lost
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch in parts whose vectors have one length, and these vectors as unit rows."""
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == length))
            yield rows, units(rows.column("vector"))


def sides(x: np.ndarray, turn: int) -> np.ndarray:
    """The bits of pass ``turn`` for each vector: on which side of random planes it lies."""
    planes = np.random.default_rng([turn, x.shape[1]]).normal(size=(x.shape[1], PLANES))
    return (x @ planes > 0) @ (1 << np.arange(PLANES - 1, -1, -1, dtype=np.int64))


def passes_needed(n: int, threshold: float, recall: float) -> int:
    """Passes that find a pair at the threshold among ``n`` vectors with probability ``recall``.

    Two vectors meet in a window when no plane separates them before the order
    is down to as many vectors as the window has.
    """
    planes = max(0.0, math.log2(max(n, 1) / WINDOW)) + 1
    meet = (1 - math.acos(threshold) / math.pi) ** planes
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet)))


def window_links(x: np.ndarray, threshold: float) -> np.ndarray:
    """For each vector the smallest place that links between neighbours lead to."""
    least, a, b = np.arange(len(x)), [], []
    for at in range(0, len(x), WINDOW):
        near = x[at:at + WINDOW] @ x[at:at + 2 * WINDOW].T >= threshold
        i, j = np.nonzero(np.triu(near, 1) & ~np.triu(near, WINDOW + 1))
        a.append(i + at)
        b.append(j + at)
    a, b = np.concatenate(a), np.concatenate(b)
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if (least == before).all():
            return least


def _links(classes: DataFrame, threshold: float, passes: int) -> DataFrame:
    """Links ``a``, ``b`` between nodes that all passes find; in each pass fewer than there are vectors."""
    label = dict(classes.dtypes)["label"]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in by_length(batches):
            for turn in range(passes):
                same = [pa.array(np.full(len(x), v, np.int32)) for v in (x.shape[1], turn)]
                yield pa.RecordBatch.from_arrays([rows.column("label"), *same, pa.array(sides(x, turn)), rows.column("node")],
                                                 names=["label", "length", "turn", "key", "node"])

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        nodes, least = table.column("node").to_numpy(), window_links(units(table.column("vector")), threshold)
        linked = np.flatnonzero(least != np.arange(len(least)))
        return pa.table({"a": nodes[linked], "b": nodes[least[linked]]})

    order = classes.select("label", "node", "vector").mapInArrow(keys, f"label {label}, length int, turn int, key bigint, node bigint")
    ranked = rank_within(order, ["label", "length", "turn"], [("key", "asc_nulls_last")], "node")
    place = F.col("position") - 1
    block = F.floor(place / BLOCK)
    # The first vectors of a block also end the one before, whose last vectors are compared with them.
    blocks = F.when((place % BLOCK < WINDOW) & (block > 0), F.array(block, block - 1)).otherwise(F.array(block))
    return (ranked.withColumn("block", F.explode(blocks)).drop("key").join(classes.select("node", "vector"), "node")
            .groupBy("label", "length", "turn", "block").applyInArrow(compared, "a bigint, b bigint"))


def _centres(members: DataFrame) -> DataFrame:
    """``component`` and ``centre``, the sum of its unit vectors.  Each batch is added up before the shuffle."""
    kind = "component bigint, centre array<double>"

    def batch_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in by_length(batches):
            of, place = np.unique(rows.column("component").to_numpy(), return_inverse=True)
            sums = np.zeros((len(of), x.shape[1]))
            np.add.at(sums, place, x)
            yield pa.RecordBatch.from_arrays([pa.array(of), pa.array(list(sums), pa.list_(pa.float64()))], names=["component", "centre"])

    def total(table: pa.Table) -> pa.Table:
        sums = table.column("centre").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).sum(axis=0)
        return pa.table({"component": table.column("component")[:1], "centre": pa.array([sums], pa.list_(pa.float64()))})

    return members.select("component", "vector").mapInArrow(batch_sums, kind).groupBy("component").applyInArrow(total, kind)


def _link_counts(members: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``links``: how many vectors of its component each vector is linked to, itself included.

    ``members`` has ``node``, ``component``, ``vector`` and ``n``, the number of its copies.
    """
    half = math.acos(threshold) / 2 - MARGIN

    def is_inner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in by_length(batches):
            centre = np.stack([c.values.to_numpy() for c in rows.column("centre")])
            length = np.linalg.norm(centre, axis=1)
            cosine = (x * centre).sum(axis=1) / np.where(length > 0, length, 1)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("node", "component", "n", "vector")), pa.array(cosine >= math.cos(half))],
                names=["node", "component", "n", "vector", "inner"])

    kind = dict(members.dtypes)["vector"]
    placed = stage(members.join(_centres(members), "component").select("node", "component", "n", "vector", "centre").mapInArrow(
        is_inner, f"node bigint, component bigint, n bigint, vector {kind}, inner boolean"), "embedding-groups")
    groups = placed.groupBy("component").agg(
        F.coalesce(F.sum(F.when(F.col("inner"), F.col("n"))), F.lit(0)).alias("n_inner"),
        F.ceil(F.count("*") / PART).cast("int").alias("parts"), F.ceil(F.count(F.when(~F.col("inner"), 1)) / PART).cast("int").alias("outer_parts"))
    sized = placed.join(groups, "component")

    # Vectors away from the centre are compared with their whole group, a part of them with a part of it at a time.
    outer, part = F.pmod(F.xxhash64("node"), F.col("outer_parts")).cast("int"), F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    columns = "component", "node", "n", "vector", "inner"
    asked = sized.filter(~F.col("inner")).select(*columns, F.lit(True).alias("asked"), outer.alias("outer"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    others = sized.filter("outer_parts > 0").select(*columns, F.lit(False).alias("asked"), F.explode(F.sequence(F.lit(0), F.col("outer_parts") - 1)).alias("outer"), part.alias("part"))

    def counted(table: pa.Table) -> pa.Table:
        one, two = (table.filter(pa.array(table.column("asked").to_numpy() == side)) for side in (True, False))
        if not len(one) or not len(two):
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        near = units(one.column("vector")) @ units(two.column("vector")).T >= threshold
        inner = two.column("inner").to_numpy()
        return pa.table({"node": np.concatenate([one.column("node").to_numpy(), two.column("node").to_numpy()[inner]]),
                         "links": np.concatenate([near @ two.column("n").to_numpy(), one.column("n").to_numpy() @ near[:, inner]])})

    found = (asked.unionByName(others).groupBy("component", "outer", "part").applyInArrow(counted, "node bigint, links bigint")
             .groupBy("node").agg(F.sum("links").alias("links")))
    return sized.join(found, "node", "left").select(
        "node", (F.when(F.col("inner"), F.col("n_inner")).otherwise(0) + F.coalesce("links", F.lit(0))).alias("links"))


def _comparable(vector: Column) -> Column:
    """Whether a vector has a direction: numbers only, not all of them zero."""
    number = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(~number & F.exists(vector, lambda v: v != 0), F.lit(False))


def _hashes(label: Column, vector: Column) -> list[Column]:
    """128 bits that stand for a labelled vector, in two columns."""
    return [F.xxhash64(label, vector).alias("high"), F.xxhash64(F.lit(1), vector, label).alias("low")]


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.999) -> DataFrame:
    """``id``, ``n_links`` and ``component_id``, one row for each row of ``vectors`` (``id``, ``label``, ``vector``).

    Two vectors with the same label are linked when their cosine is at least
    ``threshold``.  ``n_links`` counts the vectors a vector is linked to, and
    ``component_id`` is the smallest id that links lead to, its own included.
    ``recall`` is the least probability with which a lone pair at the threshold
    is found; closer pairs and larger groups are found more surely, and a pair
    below the threshold never counts.

    Rows without a label, and vectors that are null, empty, all zero or hold a
    null or a non-finite number, are linked to nothing; so are vectors of
    different length to each other.  Every row is a vector of its own, also
    where an id repeats.  A null id is never the smallest unless all are null.
    """
    rows = vectors.select("id", "label", "vector")
    usable = F.col("label").isNotNull() & _comparable(F.col("vector"))
    # Written at once, so a node keeps its number.
    classes = stage(rows.filter(usable).groupBy("label", "vector").agg(F.count("*").alias("n"), F.min("id").alias("least"))
                    .withColumn("node", F.monotonically_increasing_id()), "embedding-classes")
    largest = classes.groupBy("label", F.size("vector")).agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    groups = components(_links(classes, threshold, passes_needed(largest, threshold, recall))).withColumnRenamed("node", "of")
    known = stage(classes.join(groups, F.col("node") == F.col("of"), "left").drop("of"), "embedding-nodes")
    counts = _link_counts(known.filter("component IS NOT NULL").select("node", "component", "n", "vector"), threshold)
    smallest = known.filter("component IS NOT NULL").groupBy("component").agg(F.min("least").alias("smallest"))
    result = known.join(counts, "node", "left").join(smallest, "component", "left").select(
        *_hashes(F.col("label"), F.col("vector")), (F.coalesce("links", "n") - 1).alias("links"), F.coalesce("smallest", "least").alias("component_id"))
    keyed = rows.select("id", *(F.when(usable, h).alias(name) for h, name in zip(_hashes(F.col("label"), F.col("vector")), ("high", "low"), strict=True)))
    return keyed.join(result, ["high", "low"], "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
