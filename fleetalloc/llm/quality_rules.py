"""Quality rules: length and repetition within a document, and lines that a whole host repeats.

A line that many unrelated documents of one host carry (a banner, a licence
note, a cookie notice) says nothing about the document it stands in.  Lines are
normalised and hashed, the documents that carry each are counted per host,
lines above the limits are taken out, and a document of which too little is
left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetalloc.llm.text import let, plain, words
from fleetalloc.session import stage

SYMBOLS = "[#*$%&|<>]"


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the text.

    Each window becomes one number: its hash with the low bits replaced by its
    position.  Sorting the numbers brings equal windows together in
    n log n steps, however often one occurs.
    """

    def windows(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes)))
        return let(bits, lambda b: let(F.sort_array(F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
            lambda h, i: F.call_function("shiftleft", F.call_function("shiftright", F.xxhash64(
                h, F.get(hashes, i + 1), F.get(hashes, i + 2)), b), b).bitwiseOR(i.cast("long")),
        )), lambda keys: covered(keys, b)))

    def covered(keys: Column, b: Column) -> Column:
        def top(k: Column) -> Column:
            return F.call_function("shiftright", k, b)

        repeated = F.filter(keys, lambda k, i: F.coalesce(top(k) == top(F.get(keys, i + 1)), F.lit(False))
                            | F.coalesce(top(k) == top(F.get(keys, i - 1)), F.lit(False)))
        places = F.sort_array(F.transform(repeated, lambda k: k - F.call_function("shiftleft", top(k), b)))
        return F.aggregate(
            places, F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
            lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3).cast("long"), p - a["last"])).alias("n")),
            lambda a: a["n"])

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), windows)


def _lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def measures(text: Column) -> Column:
    """Struct of the counts that the rules within a document use; all are 0 for an empty text."""
    return let(words(text), lambda w: let(_lines_with_words(text), lambda lines: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words"),
    )))


def _host_lines(docs: DataFrame, host: str) -> DataFrame:
    """Per document its normalised lines (lower case, digits as 0, single spaces) as hashes with their lengths."""
    normal = F.lower(F.regexp_replace(F.regexp_replace(plain("text"), r"[\x20\x09\x0B-\x0D]+", " "), "[0-9]", "0"))
    return docs.select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"), F.col(host).alias("host"),
        F.transform(_lines_with_words(normal), lambda line: F.struct(
            F.xxhash64(F.trim(line)).alias("line"), F.length(F.trim(line)).alias("chars"))).alias("lines"))


def common_lines(docs: DataFrame, host: str, min_documents: int, max_share: float, lines: DataFrame | None = None) -> DataFrame:
    """``host`` and ``line`` of the lines above the limits.  ``lines``: the documents' ``_host_lines``, if they are written already.

    A line counts as common when at least ``min_documents`` different
    documents, and over ``max_share`` of the host's, carry it.  Copies of one
    document are no evidence of a shared line, and neither are copies that
    differ in shared lines only.  So lines on enough distinct texts are found
    first, and documents are then told apart by the smallest hash among their
    other lines; those without any count as one.  Near copies with a line of
    their own each can't be told from pages made up of banners, and count as
    different documents.

    Few lines are on many documents.  They are written as small tables, so that
    Spark knows their size before it joins them with all lines, and moves the
    lines only if the tables are too large to broadcast.
    """
    if lines is None:
        lines = stage(_host_lines(docs, host), "document-lines")
    texts = lines.select("host", "digest", F.explode(F.array_distinct("lines.line")).alias("line"))
    same = (F.col("line") == F.col("shared")) & F.col("host").eqNullSafe(F.col("shared_host"))

    def frequent(rows: DataFrame, name: str) -> DataFrame:
        found = rows.groupBy("host", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= min_documents)
        return stage(found.select(F.col("host").alias("shared_host"), F.col("line").alias("shared")), name)

    # A line on too few documents is on too few distinct texts, so only the others' texts are told apart.
    often = texts.join(frequent(texts, "frequent-lines"), same).groupBy("host", "digest", "line").agg(F.lit(1).alias("one"))
    shared = frequent(often, "shared-lines")
    different = (texts.join(shared, same, "left").groupBy("host", "digest")
                 .agg(F.min(F.when(F.col("shared").isNull(), F.col("line"))).alias("sketch"), F.collect_set("shared").alias("shared")))
    hosts = (different.groupBy("host", "sketch").agg(F.lit(1).alias("one"))
             .groupBy("host").agg(F.count("one").alias("host_documents")))
    carried = (different.select("host", "sketch", F.explode("shared").alias("line")).groupBy("host", "line", "sketch").agg(F.lit(1).alias("one"))
               .groupBy("host", "line").agg(F.count("one").alias("documents")).filter(F.col("documents") >= min_documents))
    return (carried.alias("l").join(hosts.alias("h"), F.col("l.host").eqNullSafe(F.col("h.host")))
            .filter(F.col("documents") > max_share * F.col("host_documents"))
            .select("l.host", "line"))


def quality_rules(docs: DataFrame, host: str = "source", min_words: int = 50, max_repeated: float = 0.5,
                  min_documents: int = 20, max_share: float = 0.05, min_left: float = 0.2) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated``
    of them in repeated three-word windows.  ``kept`` is false for these, and
    for documents with less than ``min_left`` of their characters outside the
    host's common lines.  A null or empty text has no words and fails; a null
    host is a host of its own; repeated rows each get their row.
    """
    host_lines = stage(_host_lines(docs, host), "document-lines")
    lines = host_lines.select("id", "digest", "host", F.explode("lines").alias("own"))
    common = stage(common_lines(docs, host, min_documents, max_share, host_lines).select(F.col("host").alias("common_host"), "line"), "common-lines")
    common_line = (F.col("own.line") == F.col("line")) & F.col("host").eqNullSafe(F.col("common_host"))
    # A share, so that repeated rows, which add to both sums alike, don't change it.
    left = (lines.join(common, common_line, "left").groupBy("id", "digest", F.col("host").alias("left_host"))
            .agg((F.sum(F.when(F.col("line").isNull(), F.col("own.chars")).otherwise(0)) / F.sum("own.chars")).alias("left"))
            .filter(F.col("left") < 1))
    found = docs.select("doc_id", F.xxhash64("text").alias("own_digest"), F.col(host).alias("own_host"),
                        measures(plain("text")).alias("m"))
    same = (F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("own_digest") == F.col("digest"))
            & F.col("own_host").eqNullSafe(F.col("left_host")))
    failed = (F.col("m.n_words") < min_words) | (F.col("m.n_repeat_words") > max_repeated * F.col("m.n_words"))
    return found.join(left, same, "left").select(
        "doc_id", "own_digest", "own_host", "m.*", failed.alias("base_failed"),
        (~failed & (F.coalesce("left", F.lit(1.0)) >= min_left)).alias("kept"))


def keep_good(docs: DataFrame, **limits) -> DataFrame:
    """The documents that the rules keep, with their columns unchanged."""
    host = limits.get("host", "source")
    # Filtering after the grouping keeps Spark from moving the measures into a filter, which would take them once per use.
    good = (quality_rules(docs, **limits)
            .groupBy(F.col("doc_id").alias("id"), F.col("own_digest").alias("digest"), F.col("own_host").alias("host"))
            .agg(F.bool_and("kept").alias("kept")).filter("kept"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("row_digest"))
    same = (F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("row_digest") == F.col("digest"))
            & F.col(f"row.{host}").eqNullSafe(F.col("host")))
    return rows.join(good, same, "left_semi").select("row.*")
