"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared bit-sliced.  A block holds 64 fingerprints as 64 bit
planes, one machine word per bit position.  One exclusive-or per plane compares
a fingerprint with the whole block, and carry-save counters, also one word per
digit, add up the 64 distances side by side.  A comparison ends early once all
distances in it exceed the radius.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetalloc.llm.components import components
from fleetalloc.llm.text import join_result
from fleetalloc.session import stage

# The code that runs in tasks ships with them, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 64
LANES = 64
# Fingerprints of one bucket that are held together.  Larger buckets are cut into parts of about this size,
# and every two parts are compared on their own, so that no task holds a hot bucket.
PART = 8192
# Pairs of a fingerprint and a block that are compared in one step; bounds the memory of a task.
STEP = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of the text's word shingles; 0 for a text without words.

    ASCII letters are lower-cased.  A bit is set when it is set in over half of
    the shingles' XXH64 hashes.  A text with fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(shingle)], strict=False) if len(words) >= shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), 42) for s in shingles], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), STEP):
        part = hashes[at:at + STEP]
        ones += np.unpackbits(part.view(np.uint8)).reshape(len(part), BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``id``, ``digest`` and the fingerprint as a signed number, one row per row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("digest"), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))],
                names=["id", "digest", "print"])

    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"), "text")
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(run, f"id {kind}, digest bigint, print bigint")


def within(queries: np.ndarray, blocks: np.ndarray, query_of: np.ndarray, block_of: np.ndarray, radius: int) -> np.ndarray:
    """For each pair of a query and a block, a word with a bit for every lane at most ``radius`` away.

    ``blocks`` has 64 bit planes for each block: ``blocks[bit, block]``.
    """
    digits = max(1, radius.bit_length())
    # The counters start so high that they overflow exactly when a distance passes the radius.
    start = (1 << digits) - 1 - radius
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    counters = [np.full(len(query_of), ones if start >> d & 1 else 0, dtype=np.uint64) for d in range(digits)]
    over = np.zeros(len(query_of), dtype=np.uint64)
    asked, pairs = queries[query_of], np.arange(len(query_of))
    for bit in range(BITS):
        carry = blocks[bit, block_of] ^ (np.uint64(0) - (asked >> np.uint64(bit) & np.uint64(1)))
        for counter in counters:
            counter ^= carry
            carry = carry & ~counter
        over |= carry
        if bit % 16 == 15:
            alive = over != ones
            if not alive.any():
                break
            if 2 * alive.sum() < len(alive):
                counters, over = [c[alive] for c in counters], over[alive]
                asked, block_of, pairs = asked[alive], block_of[alive], pairs[alive]
    found = np.zeros(len(query_of), dtype=np.uint64)
    found[pairs] = ~over
    return found


def planes(buckets: list[np.ndarray], sizes: list[int]) -> np.ndarray:
    """Bit planes of fingerprints; bucket ``i`` takes ``sizes[i]`` blocks of 64, the last one filled up with zeros."""
    lanes, at = np.zeros((sum(sizes), LANES), dtype=np.uint64), 0
    for bucket, size in zip(buckets, sizes, strict=True):
        lanes[at:at + size].reshape(-1)[:len(bucket)] = bucket
        at += size
    return np.stack([
        np.packbits((lanes >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1, bitorder="little").view("<u8")[:, 0]
        for bit in range(BITS)])


def part_links(asked: list[np.ndarray], others: list[np.ndarray], radius: int) -> tuple[list[int], list[int]]:
    """Links that connect the fingerprints of ``asked[i]`` with those of ``others[i]`` within the radius.

    Fingerprints that other links connect already get no link of their own, so
    their number stays below that of the fingerprints.
    """
    sizes = [-(-len(o) // LANES) for o in others]
    first_block = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    blocks = planes(others, sizes)
    counts = np.array([len(q) * n for q, n in zip(asked, sizes, strict=True)])
    queries = np.concatenate(asked)
    first_query = np.concatenate([[0], np.cumsum([len(q) for q in asked])]).astype(np.int64)
    part_of = np.repeat(np.arange(len(asked)), counts)
    within_part = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    per = np.array(sizes)[part_of]
    query_of = first_query[part_of] + within_part // per
    block_of = first_block[part_of] + within_part % per
    found = np.concatenate([within(queries, blocks, query_of[i:i + STEP], block_of[i:i + STEP], radius)
                            for i in range(0, len(query_of), STEP)])
    end = np.cumsum(counts)
    n_found = np.add.reduceat(np.bitwise_count(found), end - counts, dtype=np.int64)
    a, b = [], []
    for k, (one, two) in enumerate(zip(asked, others, strict=True)):
        if n_found[k] == (len(one) if one is two else 0):
            continue  # Nothing, or each fingerprint only itself.
        hits = found[end[k] - counts[k]:end[k]].reshape(len(one), sizes[k])
        prints, label = np.unique(np.concatenate([one, two]), return_inverse=True)
        own, other = label[:len(one)], label[len(one):]
        label = np.arange(len(prints))
        for i in np.flatnonzero(hits.any(axis=1)):
            near = other[np.flatnonzero(np.unpackbits(hits[i].view(np.uint8), bitorder="little")[:len(two)])]
            groups = np.unique(label[np.append(near, own[i])])
            for group in groups[1:]:
                a.append(int(prints[group]))
                b.append(int(prints[groups[0]]))
                label[label == group] = groups[0]
    return a, b


def links(prints: DataFrame, radius: int = 3, part: int = PART) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``radius`` bits apart.

    The bits are cut into ``radius + 2`` blocks.  Two such fingerprints agree
    in at least two blocks, so each pair of blocks gives buckets in which to
    compare; no pair within the radius is missed.  A bucket of more than
    ``part`` fingerprints is cut into parts by hash, and each row compares two
    of them.
    """
    cuts = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in (x | y for x, y in combinations(masks, 2))]
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(m).cast("long")).alias("key"))
                     for i, m in enumerate(signed)])
    rows = prints.select("print").distinct().select("print", F.explode(keys).alias("bucket"))
    hot = (rows.groupBy("bucket").agg(F.count("*").alias("n")).filter(F.col("n") > part)
           .select(F.col("bucket").alias("hot"), F.ceil(F.col("n") / part).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    pairs = (rows.join(hot, F.col("bucket") == F.col("hot"), "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .select("print", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .groupBy("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .agg(F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("print"))).alias("asked"),
                  F.collect_list(F.when(F.col("own") > F.col("other"), F.col("print"))).alias("others"))
             .filter(F.when(F.col("low") == F.col("high"), F.size("asked") > 1).otherwise((F.size("asked") > 0) & (F.size("others") > 0)))
             .select("asked", "others"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [(c.values.to_numpy().view(np.uint64), c.offsets.to_numpy()) for c in (batch.column("asked"), batch.column("others"))]
            asked, others, weight = [], [], 0
            for i in range(batch.num_rows):
                one, two = (values[offsets[i]:offsets[i + 1]] for values, offsets in lists)
                # Without a second part, the first is compared with itself.
                two = two if len(two) else one
                asked.append(one)
                others.append(two)
                weight += len(one) * -(-len(two) // LANES)
                if weight >= STEP or i == batch.num_rows - 1:
                    a, b = part_links(asked, others, radius)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in (a, b)], names=["a", "b"])
                    asked, others, weight = [], [], 0

    return pairs.mapInArrow(run, "a bigint, b bigint")


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``id``, ``digest``, ``print``, ``component`` (a fingerprint that names the group) and ``component_id``, one row per row."""
    prints = stage(fingerprints(docs, shingle), "fingerprints")
    groups = components(links(prints, radius))
    least = prints.groupBy("print").agg(F.min("id").alias("least"))
    joined = least.join(groups, F.col("print") == F.col("node"), "left").withColumn("component", F.coalesce("component", "print"))
    smallest = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(smallest, "component").select(F.col("print").alias("of"), "component", "component_id")
    return prints.join(named, F.col("print") == F.col("of")).drop("of")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``id``, ``digest``, ``fingerprint`` (16 hex digits) and ``component_id``, one row per row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that links lead to (null where none of
    them has an id).  Copies share a fingerprint, so only distinct fingerprints
    are compared.  Texts without words have fingerprint 0 and are linked like
    any other.
    """
    return _grouped(docs, shingle, radius).select(
        "id", "digest", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of each group of near duplicates, columns unchanged: that with the smallest id, if any has one.

    Where several versions share this id, the one with the smallest digest
    stays, and of repeated rows the smallest.
    """
    first = (_grouped(docs, shingle, radius).groupBy("component")
             .agg(F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "digest")).alias("first")).select("first.id", "first.digest"))
    rows = join_result(docs, first, "left_semi")
    return rows.groupBy(F.col("row.doc_id"), F.xxhash64("row.text")).agg(F.min("row").alias("row")).select("row.*")
