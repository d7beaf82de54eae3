"""Mixing of sources to target weights, by words.

Every source gets a target from its weight.  Whole epochs over the source come
first; what is left of the target is filled with a weighted sample without
replacement after Efraimidis and Spirakis: each document draws an exponential
key divided by its quality weight, and the documents with the smallest keys are
taken until the budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetalloc.llm.text import WORD, plain
from fleetalloc.session import stage

SLICES = 4096


def quality_weight(text: Column) -> Column:
    """0.25 to 1: the share of characters that are no markup or table signs, as a sampling weight."""
    signs = F.regexp_count(text, F.lit("[#*$%&|<>{}=_^~]"))
    return 1 - F.least(F.lit(0.75), 10 * signs / (F.length(text) + 1))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_epochs: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``source`` and ``source_size``.

    The sources, by code point and null last, take the weights in turn and
    split ``share`` of all words by them.  No target exceeds ``most_epochs``
    times its source; the excess goes to the others by weight.  Sources fill up
    in the order of size to weight, so one pass over them in that order finds
    who is full and the common level of the rest.  The table has one row per
    source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    order = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = (F.col("budget") - F.col("full_before")) / F.col("weight_on")
    return (
        sizes.withColumn("weight", weight).withColumn("full", F.col("source_size") * float(most_epochs))
        .withColumn("budget", F.least(F.lit(float(share)), F.lit(float(most_epochs))) * F.sum("source_size").over(everything))
        .withColumn("full_before", F.sum("full").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("full"))
        .withColumn("weight_on", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("is_full", F.col("full") / F.col("weight") <= level)
        .withColumn("level", F.max(F.when(~F.col("is_full"), level)).over(everything))
        .select("source", "source_size", F.when(F.col("is_full"), F.col("full"))
                .otherwise(F.col("level") * F.col("weight")).alias("target"))
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most_epochs: float = 2.0,
        seed: int = 7, split_last: bool = True) -> DataFrame:
    """One row per document: ``size`` in words and ``taken``, the words that the mix takes of it.

    ``epochs`` counts the complete passes over the source and ``extra`` the
    words taken beyond them.  With ``split_last`` the document at the edge of a
    source's budget gives just the words that are missing; without, it is taken
    whole if that comes nearer to the target.  The keys are hashes of the
    document and ``seed``, so reruns agree; repeated rows share a key and are
    taken one after the other.  Null texts have size 0.  Null sources form one
    source.

    No source is sorted as a whole.  Its keys fall into ``SLICES`` ranges; the
    words in each are summed, and only the range in which the budget ends is
    sorted.
    """
    size = F.regexp_count(plain("text"), F.lit(WORD)).cast("long")
    digest = F.xxhash64("text")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), digest), 11) + 0.5) / float(2**53)
    sized = docs.select(
        "doc_id", "source", digest.alias("digest"), size.alias("size"),
        # The exponential key on a scale from 0 to 1, which keeps the order.
        (1 - F.exp(F.log(uniform) / quality_weight(plain("text")))).alias("key"),
    ).withColumn("slice", F.floor(F.col("key") * SLICES))
    # Read three times below; the texts are read once.
    sized = stage(sized, "document-sizes")
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most_epochs)
    before = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    budgets = (
        slices.withColumn("before", before).alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .withColumn("epochs", epochs)
        .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
        .select(F.col("s.source").alias("of"), F.col("slice").alias("at"), "source_size", "target", "epochs",
                (F.col("rest") - F.col("before")).alias("budget"), "words")
    )
    mixed = sized.join(budgets, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at"))).drop("of", "at")
    whole = (F.col("budget") >= F.col("words")) | (F.col("budget") <= 0)
    order = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "digest").rowsBetween(Window.unboundedPreceding, 0)
    missing = F.col("budget") - F.sum("size").over(order) + F.col("size")
    edge = (F.greatest(F.lit(0), F.least(F.col("size"), missing)) if split_last
            else F.when(2 * missing >= F.col("size"), F.col("size")).otherwise(0))
    columns = ["doc_id", "digest", "source", "size", "source_size", "target", "epochs", "extra"]
    settled = mixed.filter(whole).withColumn("extra", F.when(F.col("budget") > 0, F.col("size")).otherwise(0)).select(columns)
    edges = mixed.filter(~whole).withColumn("extra", edge).select(columns)
    return settled.unionByName(edges).withColumn("taken", F.col("epochs") * F.col("size") + F.col("extra"))


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: each document as often as it is taken, with ``epoch`` from 0; documents not taken are absent."""
    times = F.col("epochs") + F.when(F.col("extra") > 0, 1).otherwise(0)
    taken = (mix(docs, split_last=False, **how).filter("taken > 0")
             .groupBy(F.col("doc_id").alias("id"), "digest", F.col("source").alias("of")).agg(F.max(times).cast("int").alias("times")))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("row_digest"))
    same = (F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("row_digest") == F.col("digest"))
            & F.col("row.source").eqNullSafe(F.col("of")))
    epochs = rows.join(taken, same).select("row", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"))
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c != "epoch"]
    return epochs.select(*kept, "epoch")
