"""Training documents that hold passages of benchmark items, also with some words changed.

Spaced seeds find the places to look at.  A seed mask looks at some tokens of a
window and ignores the others, so two passages share a seed value although the
ignored tokens differ.  Equal values of training and benchmark windows give the
alignments, and each alignment is then checked token by token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetalloc.llm.text import join_result, keyed, let, plain

# Offsets that count; the others are ignored.  Whichever 3 tokens of a 16-token window change, one of these masks
# fits between them somewhere in it.
MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 2, 8, 10, 11), (0, 1, 2, 4, 5, 6))
# The same for whole items of 10 to 15 tokens, of which a fifth may change.
SHORT_MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
LEAST, LONG = 10, 16
# Bits of the filter that tells which places of a document can start a benchmark window at all.
SLOTS = 1 << 20
# The benchmark's seed table is sent to all executors only up to this many windows (about 40 bytes each).
MAX_BROADCAST_WINDOWS = 1_000_000


def tokens(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _seed(ids: Column, place: Column, mask: tuple[int, ...]) -> Column:
    return F.xxhash64(F.lit((MASKS + SHORT_MASKS).index(mask)), *[F.get(ids, place + at) for at in mask])


def _seeds(ids: Column, masks: tuple[tuple[int, ...], ...], places: Column | None = None) -> Column:
    """Array of ``(place, seed)``: a value for each mask at each place of the text (or at the given ones) where it fits."""
    if places is None:
        places = F.transform(ids, lambda _, i: i)

    def masked(place: Column) -> Column:
        return F.array(*[F.when(place + mask[-1] < F.size(ids), F.struct(place.alias("place"), _seed(ids, place, mask).alias("seed"))) for mask in masks])

    return F.when(F.size(ids) >= LEAST, F.array_compact(F.flatten(F.transform(places, masked))))


def _slot(ids: Column, place: Column, masks: tuple[tuple[int, ...], ...]) -> Column:
    """Where the filter has the tokens that all windows of these masks begin with."""
    head = [at for at in range(len(masks[0])) if all(mask[at] == at for mask in masks)]
    return F.pmod(F.xxhash64(F.lit(len(head)), *[F.get(ids, place + at) for at in head]), F.lit(SLOTS))


def _slots(ids: Column, masks: tuple[tuple[int, ...], ...]) -> Column:
    return F.transform(ids, lambda _, i: _slot(ids, i, masks))


def _filter(slots: DataFrame) -> DataFrame:
    """One row with an array of ``SLOTS`` bits, of which the given ones are set."""
    found = slots.select(F.expr("slot div 64").alias("word"), F.expr("shiftleft(1L, cast(slot % 64 as int))").alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    words = slots.sparkSession.range(SLOTS // 64).join(found, F.col("id") == F.col("word"), "left")
    return words.agg(F.transform(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))), lambda w: w["bits"]).alias("filter"))


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 16, min_equal: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that overlap.

    They overlap when, in some alignment, at least ``min_equal`` of ``window``
    consecutive tokens agree (of the whole item if it is shorter).  Columns:
    ``id`` and ``digest`` of the document, ``item_id``, ``equal_tokens`` of the
    best alignment and ``start``, the token at which the item begins in the
    document (negative if its beginning is missing).  With the default limits
    no overlap is missed; looser ones find only those that share a seed.  Texts of under ten
    tokens, null texts included, are no evidence and match nothing.  Benchmark
    rows with equal text count as one item, the smallest ``item_id``.
    """
    items = (benchmark.groupBy(plain("text").alias("item")).agg(F.min("item_id").alias("item_id"))
             .withColumn("key", F.xxhash64("item")))
    # Windows carry their item's key, not its text: an item has as many windows as tokens.
    hashed = items.select("key", F.transform(tokens(F.col("item")), lambda t: F.xxhash64(t)).alias("ids"))
    short = F.size("ids") < LONG
    probes = hashed.select("key", F.explode(F.when(short, _seeds(F.col("ids"), SHORT_MASKS)).otherwise(_seeds(F.col("ids"), MASKS))).alias("s")).select(
        "key", F.col("s.place").alias("item_place"), F.col("s.seed").alias("item_seed"))
    known = _filter(hashed.select(F.explode(F.when(short, _slots(F.col("ids"), SHORT_MASKS)).otherwise(_slots(F.col("ids"), MASKS))).alias("slot")))
    n_windows = items.agg(F.sum(F.length("item"))).first()[0]
    any_short = hashed.filter(short & (F.size("ids") >= LEAST)).limit(1).count()

    def candidates(text: Column, bits: Column) -> Column:
        """The seeds at those places of a document where a window of the benchmark can begin."""
        def found(ids: Column, masks: tuple[tuple[int, ...], ...]) -> Column:
            def begins(i: Column) -> Column:
                return let(_slot(ids, i, masks), lambda slot: F.getbit(F.get(bits, F.floor(slot / 64).cast("int")), (slot % 64).cast("int")) == 1)

            return _seeds(ids, masks, F.array_compact(F.transform(ids, lambda _, i: F.when(begins(i), i))))

        return let(F.transform(tokens(text), lambda t: F.xxhash64(t)), lambda ids: F.concat(
            *[found(ids, masks) for masks in ((MASKS, SHORT_MASKS) if any_short else (MASKS,))]))

    seeds = (keyed(docs).withColumn("filter", known.scalar())
             .select("id", "digest", F.explode(candidates(F.col("text"), F.col("filter"))).alias("s")).select("id", "digest", "s.*"))
    # An item has fewer windows than characters, so this bounds the table that is sent.
    table = F.broadcast(probes) if len(MASKS) * (n_windows or 0) <= MAX_BROADCAST_WINDOWS else probes
    alignments = (seeds.join(table, F.col("seed") == F.col("item_seed"))
                  .groupBy("id", "digest", "key").agg(F.collect_set(F.col("place") - F.col("item_place")).alias("starts")))

    def best(equal: Column) -> Column:
        """Most equal tokens in any window of the alignment."""
        size = F.least(F.size(equal), F.lit(window))
        return F.array_max(F.transform(
            F.sequence(F.lit(1), F.size(equal) - size + 1),
            lambda at: F.aggregate(F.slice(equal, at, size), F.lit(0), lambda n, e: n + e)))

    def overlap(doc: Column, found: Column) -> Column:
        """An item's best alignment with the document, the first of equally good ones."""
        return let(tokens(found["item"]), lambda item: F.struct(
            found["key"].alias("key"), found["item_id"].alias("item_id"), F.size(item).alias("size"),
            F.array_max(F.transform(found["starts"], lambda start: F.struct(
                best(F.transform(item, lambda t, i: F.coalesce(
                    (t == F.get(doc, i + start)).cast("int"), F.lit(0)))).alias("equal"),
                (-start).alias("back")))).alias("best")))

    per_document = (alignments.join(items, "key").groupBy("id", "digest")
                    .agg(F.collect_list(F.struct("key", "item", "item_id", "starts")).alias("found")))
    checked = join_result(docs.select("doc_id", "text"), per_document, "inner").select(
        F.col("row.doc_id").alias("id"), F.xxhash64("row.text").alias("digest"),
        F.explode(let(tokens(F.col("row.text")), lambda doc: F.transform(
            F.col("found"), lambda found: overlap(doc, found)))).alias("a"))
    enough = F.col("a.best.equal") >= min_equal * F.least(F.col("a.size"), F.lit(window))
    # Repeated rows of a document give the same overlaps.
    return (checked.filter(enough).dropDuplicates(["id", "digest", "a"])
            .select("id", "digest", "a.item_id", F.col("a.best.equal").alias("equal_tokens"), (-F.col("a.best.back")).alias("start")))


def clean_documents(docs: DataFrame, benchmark: DataFrame, **how) -> DataFrame:
    """The documents that overlap no benchmark item, with their columns unchanged."""
    hits = contaminated(docs, benchmark, **how).select("id", "digest").distinct()
    return join_result(docs, hits, "left_anti").select("row.*")
