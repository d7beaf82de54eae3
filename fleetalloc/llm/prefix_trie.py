"""The tree of shared beginnings of conversations, with what a prompt cache could save at each node.

A node is a distinct sequence of first turns.  Conversations with the same turns
are one row of the work that follows.  Rows are range-partitioned and sorted by
their turns' ids, so all rows below a node lie side by side, and cut into blocks
of bounded size.  A block is a padded matrix of numbered turns.  Sorted with
``lexsort``, a row starts a new node at a depth when any column up to there
differs from the row above.  Sums from each start to the next give every node's
totals, from the deepest column up.

Only nodes on the way to a block's first or last row can reach into other
blocks.  There are at most two for each block and depth; their sums are added
up by key, and one task joins them to a tree.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetalloc.llm.text import WORD, plain
from fleetalloc.session import stage

# The code that runs in tasks ships with them, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matrix cells of a block; bounds the memory of a task.  A longer conversation is a block of its own.
CELLS = 1 << 20
NONE = sha256(b"").hexdigest()
NODE = pa.schema([
    ("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("words", pa.int64()), ("ends_sha256", pa.string())])
KIND = ("key binary, parent_key binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
        "n_leaves bigint, saved_tokens bigint, words bigint, ends_sha256 string")


def _hashes(value: Column) -> tuple[Column, Column]:
    """128 bits that stand for a value, in two columns."""
    return F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``ids`` (two hashes for each turn) and ``words`` of each turn, in order."""
    said = F.struct(plain("role"), plain("text"))
    turn = F.struct("seq", F.struct(*_hashes(said)).alias("id"), F.regexp_count(plain("text"), F.lit(WORD)).cast("long").alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    return (rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.words").alias("words")))


def _ends(sequences: DataFrame) -> DataFrame:
    """For each distinct sequence of turns the digest of its conversations' ids, in ascending order.

    A digest has to read the ids one after the other.  They are sorted by Spark
    and pass through the task, which holds one batch of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low, ids = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero(np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])]))
            done = []
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)], strict=True):
                said = ",".join(map(str, ids[a:b].tolist())).encode()
                if current == (high[a], low[a]):
                    digest.update(b"," + said)
                    continue
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = (high[a], low[a]), sha256(said)
            yield _ended(done)
        yield _ended([(*current, digest.hexdigest())] if current else [])

    order = "high", "low", "conv_id"
    rows = sequences.select(*_hashes(F.col("ids")), "conv_id").repartition("high", "low").sortWithinPartitions(*order)
    return rows.mapInArrow(run, "high bigint, low bigint, ends string")


def _ended(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
    high, low, ends = zip(*done, strict=True) if done else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(ends, pa.string())], names=["high", "low", "ends"])


# ---------------------------------------------------------------- one block

def numbered(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Small numbers for pairs of hashes: equal for equal pairs."""
    order = np.lexsort((low, high))
    new = (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])
    numbers = np.zeros(len(high), dtype=np.int32)
    numbers[order[1:]] = np.cumsum(new)
    return numbers


def prefix_keys(high: np.ndarray, low: np.ndarray) -> list[bytes]:
    """A key for every beginning of a sequence, the empty one first."""
    digest, keys = blake2b(digest_size=16), []
    keys.append(digest.digest())
    for turn in np.column_stack([high, low]):
        digest.update(turn.tobytes())
        keys.append(digest.copy().digest())
    return keys


def block_nodes(lengths: np.ndarray, high: np.ndarray, low: np.ndarray, words: np.ndarray, copies: np.ndarray, least: np.ndarray, ends: list[str]) -> pa.Table:
    """Nodes of distinct sequences that lie side by side in Spark's order.

    ``high``, ``low`` and ``words`` have the turns of all sequences one after
    the other.  A node with a ``key`` can have rows in other blocks: its sums
    are those of this block's part, without itself and without other such nodes
    and what lies below them.
    """
    width, offsets = int(lengths.max()), np.concatenate([[0], np.cumsum(lengths)])
    filled = np.arange(width) < lengths[:, None]
    ids, said = np.full(filled.shape, -1, dtype=np.int32), np.zeros(filled.shape, dtype=np.int64)
    ids[filled], said[filled] = numbered(high, low), words
    order = np.lexsort(ids.T[::-1]) if width else np.arange(len(ids))
    ids, said, lengths, copies, least = ids[order], said[order], lengths[order], copies[order], least[order]
    # For each depth, whether a row starts a new node there; all rows are below the root.
    starts = np.ones((len(ids), width + 1), dtype=bool)
    starts[1:, 0] = False
    starts[1:, 1:] = np.logical_or.accumulate(ids[1:] != ids[:-1], axis=1)
    edges = {int(np.flatnonzero(order == i)[0]): prefix_keys(high[offsets[i]:offsets[i + 1]], low[offsets[i]:offsets[i + 1]]) for i in {0, len(ids) - 1}}

    def level(depth: int) -> tuple[np.ndarray, np.ndarray, dict[int, bytes]]:
        """First rows, smallest conversations, and keys of the runs that reach into other blocks."""
        first = np.flatnonzero(starts[:, depth])
        keys = {int(np.searchsorted(first, row, "right")) - 1: k[depth] for row, k in edges.items() if depth < len(k)}
        return first, np.minimum.reduceat(least, first), keys

    leaves, saved, found = np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids), dtype=np.int64), []
    below, here = np.zeros(len(ids), dtype=np.int64), level(width)
    for depth in range(width, -1, -1):
        first, conv, keys = here
        above = level(depth - 1) if depth else None
        real = lengths[first] >= depth  # the others are padding
        inner = real.copy()
        inner[list(keys)] = False
        n, children = np.add.reduceat(copies, first), np.add.reduceat(below, first)
        last = said[first, depth - 1] if depth else np.zeros(1, dtype=np.int64)
        leaves[first[inner]] += children[inner] == 0
        saved[first[inner]] += ((n - 1) * last)[inner]
        below[:] = 0
        below[first[inner]] = 1
        place = np.flatnonzero(real)
        parents, parent_keys = [None] * len(place), [None] * len(place)
        if above:
            run = np.searchsorted(above[0], first[place], "right") - 1
            parent_keys = [above[2].get(r) for r in run.tolist()]
            parents = [None if k else c for k, c in zip(parent_keys, above[1][run].tolist(), strict=True)]
        found.append(pa.table([
            pa.array([keys.get(p) for p in place.tolist()], pa.binary()), pa.array(parent_keys, pa.binary()), pa.array(conv[place]),
            pa.array(np.full(len(place), depth)), pa.array(parents, pa.int64()), pa.array(n[place]), pa.array(children[place]),
            pa.array(np.add.reduceat(leaves, first)[place]), pa.array(np.add.reduceat(saved, first)[place]), pa.array(last[place]),
            pa.array([ends[order[r]] if lengths[r] == depth else None for r in first[place].tolist()], pa.string())], schema=NODE))
        for run in keys:  # its sums reach the nodes above once all parts are together
            rows = slice(first[run], first[run + 1] if run + 1 < len(first) else None)
            leaves[rows] = saved[rows] = 0
        here = above
    return pa.concat_tables(found)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted sequences of a partition into blocks and return their nodes."""
    for batch in batches:
        lengths = batch.column("words").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        at, width = 0, 0
        for i, length in enumerate([*lengths.tolist(), None]):
            if length is None or i > at and (i + 1 - at) * max(width, length) > CELLS:
                if i > at:
                    rows = batch.slice(at, i - at)
                    turns = rows.column("ids").flatten()
                    high, low = (c.to_numpy() for c in turns.flatten())
                    yield from block_nodes(lengths[at:i], high, low, rows.column("words").flatten().to_numpy(), rows.column("n").to_numpy(),
                                           rows.column("least").to_numpy(), rows.column("ends").to_pylist()).combine_chunks().to_batches()
                at, width = i, 0
            width = max(width, length or 0)


def _joined(table: pa.Table) -> pa.Table:
    """The nodes that several blocks share, each with the sums of all its parts, put together to the top of the tree."""
    nodes = {node["key"]: node for node in table.to_pylist()}
    for node in sorted(nodes.values(), key=lambda node: -node["depth"]):
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if parent := nodes.get(node["parent_key"]):
            node["parent_conv_id"] = parent["conv_id"]
            for total, more in ("n_children", 1), ("n_leaves", node["n_leaves"]), ("saved_tokens", node["saved_tokens"]):
                parent[total] += more
    return pa.Table.from_pylist(list(nodes.values()), schema=NODE)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` has ``conv_id``, ``seq``, ``role`` and ``text``.  Null roles and
    texts are empty; turns with equal ``seq`` come in a fixed order that depends
    on what they say; turns without a ``conv_id`` are left out.
    ``conversations`` may name more conversations, which have no turns.

    Result: ``conv_id``, the smallest conversation that starts like this;
    ``depth``; ``parent_conv_id``, that of the node one turn up; ``n_convs``,
    such conversations; ``n_children``; ``n_leaves``, nodes without children
    from here down; ``saved_tokens``, the words that need not be read again
    from here down when each node is read once; ``ends_sha256``, the digest of
    the ids of the conversations that end here.  Without any conversation there
    are no rows.  A conversation's turns are held together, with 24 bytes each.
    """
    sequences = stage(_sequences(turns, conversations), "turn-sequences")
    distinct = sequences.groupBy("ids", "words").agg(F.count("*").alias("n"), F.min("conv_id").alias("least"))
    classes = distinct.select("*", *_hashes(F.col("ids"))).join(_ends(sequences), ["high", "low"]).drop("high", "low")
    nodes = stage(classes.repartitionByRange("ids").sortWithinPartitions("ids").mapInArrow(_blocks, KIND), "trie-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    parts = nodes.filter("key IS NOT NULL").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), *sums, F.max("words").alias("words"), F.max("ends_sha256").alias("ends_sha256"))
    top = stage(parts.groupBy(F.lit("all")).applyInArrow(_joined, KIND), "trie-top")
    parents = top.select(F.col("key").alias("of"), F.col("conv_id").alias("above"))
    inner = (nodes.filter("key IS NULL").join(parents, F.col("parent_key") == F.col("of"), "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).drop("of", "above"))
    return inner.unionByName(top).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                                         F.coalesce("ends_sha256", F.lit(NONE)).alias("ends_sha256"))
