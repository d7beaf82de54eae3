"""Removal of line runs that an earlier document, or an earlier place, already holds.

The texts are read as sequences of line ids, and repeated runs are found as in
a suffix array.  Prefix doubling names the first 1, 2, 4, 8... lines of every
suffix; two overlapping names identify a prefix of any length.  The suffixes
that share a prefix form one interval of the suffix array, here one group of
equal names.  Each group's first place keeps its lines; the run is deleted at
all later places.

A run counts once it has ``min_words`` words.  It is enough to name the
shortest such run from each line on and the shortest one up to each line:
together they cover exactly the lines of all longer repeated runs.  A run
therefore has at most ``min_words`` lines, and the number of doublings is fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetalloc.llm.text import WORD, join_result, keyed, let, with_columns


def _sequence(text: Column) -> Column:
    """The lines that have a word: place in the text, id, number of words."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        i.alias("place"), F.xxhash64(F.btrim(line)).alias("id"), F.regexp_count(line, F.lit(WORD)).alias("words")))
    return F.filter(lines, lambda line: line["words"] > 0)


def _runs(lines: Column, min_words: int) -> Column:
    """The shortest runs with ``min_words`` words: name, first and last place."""
    doublings = (min_words - 1).bit_length()

    def shortest(first: Column, last: Column) -> Column:
        """How many lines, from the first place to the last, reach ``min_words``; null if all of them do not."""
        return F.aggregate(
            F.sequence(first, last), F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words")),
            lambda a, i: F.when(a["words"] >= min_words, a).otherwise(F.struct(
                (a["lines"] + 1).alias("lines"), (a["words"] + F.get(lines, i)["words"]).alias("words"))),
            lambda a: F.when(a["words"] >= min_words, a["lines"]))

    def named(names: list[Column]) -> Column:
        if len(names) <= doublings:
            last, step = names[-1], 2 ** (len(names) - 1)
            twice = F.transform(last, lambda name, i: F.xxhash64(name, F.get(last, i + step)))
            return let(twice, lambda more: named([*names, more]))

        def run(first: Column, length: Column) -> Column:
            name = F.lit(None).cast("long")
            for k, of in enumerate(names):
                name = F.when(length >= 2**k, F.xxhash64(F.get(of, first), F.get(of, first + length - 2**k), length)).otherwise(name)
            return F.struct(name.alias("name"), F.get(lines, first)["place"].alias("start"),
                            F.get(lines, first + length - 1)["place"].alias("end"))

        def back(onward: Column) -> Column:
            """The shortest runs up to each line, without those that are also the shortest from their first line on."""
            return F.transform(lines, lambda line, i: let(
                shortest(i, F.greatest(i + 1 - min_words, F.lit(0))),
                lambda n: F.when(n.isNotNull() & (F.get(onward, i + 1 - n)["end"] != line["place"]), run(i + 1 - n, n))))

        onward = F.transform(lines, lambda _, i: let(
            shortest(i, F.least(i + min_words, F.size(lines)) - 1), lambda n: F.when(n.isNotNull(), run(i, n))))
        return let(onward, lambda found: F.array_compact(F.concat(found, back(found))))

    return let(F.transform(lines, lambda line: line["id"]), lambda ids: named([ids]))


def later_copies(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """``id``, ``digest``, ``start``, ``end``: runs of lines (places from 0) that repeat an earlier run.

    Earlier means in a document with a smaller ``doc_id`` (null first), or
    further up in the same one without overlap.
    """
    runs = keyed(docs).select("id", "digest", F.explode(let(
        _sequence(F.col("text")), lambda lines: _runs(lines, min_words))).alias("run")).select("id", "digest", "run.*")
    firsts = (runs.groupBy("name").agg(F.min(F.struct("id", "digest", "start", "end")).alias("first"), F.count("*").alias("n"))
              .filter("n > 1").select("name", "first"))
    same = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("digest") == F.col("first.digest"))
    return (runs.join(firsts, "name").filter(~same | (F.col("start") > F.col("first.end")))
            .select("id", "digest", "start", "end"))


def dedup_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """All documents, their text without later copies of line runs of ``min_words`` words or more.

    Added columns: ``lines_removed`` and ``emptied`` (the text had words and
    has none left).  ``n_chars`` is brought up to date where it exists.  Null
    texts stay null.  Rows with the same id and text count as one document and
    all keep what it keeps.  A single line with enough words is a run too.
    """
    gone = (later_copies(docs, min_words).select("id", "digest", F.explode(F.sequence("start", "end")).alias("place"))
            .groupBy("id", "digest").agg(F.collect_set("place").alias("gone")))
    text = F.col("row.text")
    kept = let(F.split(text, "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone")), lambda i: F.get(lines, i)), "\n"))
    joined = join_result(docs, gone).withColumn("kept", F.when(F.col("gone").isNull(), text).otherwise(kept))
    values = {"text": F.col("kept")}
    if "n_chars" in docs.columns:
        values["n_chars"] = F.length("kept").cast(docs.schema["n_chars"].dataType)
    return with_columns(
        joined, docs, **values, lines_removed=F.coalesce(F.size("gone"), F.lit(0)),
        emptied=F.col("gone").isNotNull() & ~F.col("kept").rlike(r"[^\x20\x09-\x0D]"))
