"""Language of texts, by Bayes' rule over all the evidence there is.

Four kinds of evidence are multiplied: how likely each language makes the
text's byte pairs, which language the markup declares, which mark the address
has (a language code as first part of the path, else the top-level domain), and
which languages the host uses.  The host's shares are smoothed towards those of
its address mark, and these towards the shares of the whole corpus, so a host
with few pages borrows from similar ones.

Everything is learned from the corpus by grouped aggregation.  The declared
languages, right for most texts, label the byte pairs; how far declarations and
marks can be trusted follows from how often they agree with the text.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetalloc.session import stage

# The code that runs in tasks ships with them, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes that stand for themselves: small letters and all parts of non-ASCII characters; the rest count as a space.
FOLD = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
# The byte pairs that UTF-8 allows after folding; only these take room in a profile.
_SINGLE, _NEXT, _LEAD = [32, *range(97, 123)], [*range(0x80, 0xC0)], [*range(0xC2, 0xF5)]
PAIRS = np.array(sorted([a << 8 | b for a in _SINGLE + _NEXT for b in _SINGLE + _LEAD] + [a << 8 | b for a in _NEXT + _LEAD for b in _NEXT]))
# Languages whose counts a task holds at a time.
HELD = 100
MARKUP = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[#\w]+;", re.DOTALL | re.IGNORECASE)
HOST = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
PATH_CODE = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//[^/?#]*/([a-zA-Z]{2})(?:[/?#]|$)"


class Profiles(NamedTuple):
    languages: list[str]
    pairs: np.ndarray  # log-probability of each of PAIRS, a column per language


def page_texts(pages: DataFrame) -> DataFrame:
    """Pages as input of this module: the declared language is that of the ``html`` element."""
    declared = F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-zA-Z]+)", 1)
    host = F.lower(F.regexp_extract("url", HOST, 1))
    code = F.lower(F.regexp_extract("url", PATH_CODE, 1))
    mark = F.when(code != "", F.concat(F.lit("/"), code)).otherwise(F.regexp_extract(host, r"([^.]*)$", 1))
    return pages.select(F.col("page_id").alias("id"), host.alias("host"), F.lower(declared).alias("declared"), mark.alias("mark"), F.col("html").alias("text"))


def pair_counts(text: str | None) -> np.ndarray:
    """How often each of the 65536 byte pairs occurs in the text, markup aside; pairs of spaces don't count."""
    text = text or ""
    if "<" in text:
        text = MARKUP.sub(" ", text)
    data = np.frombuffer(text.lower().encode("utf-8", "replace").translate(FOLD), dtype=np.uint8).astype(np.int32)
    counts = np.bincount(data[:-1] << 8 | data[1:], minlength=1 << 16)
    counts[32 << 8 | 32] = 0
    return counts


def learn_profiles(texts: DataFrame, codes: Collection[str] | None = None) -> Profiles:
    """Byte-pair profiles of all declared languages (of those in ``codes``, if given), counted over all texts that declare one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch.column("text"), batch.column("declared").to_pylist(), strict=True):
                if language not in totals:
                    if len(totals) >= HELD:
                        yield _sums(totals)
                        totals = {}
                    totals[language] = np.zeros(1 << 16, np.int64)
                totals[language] += pair_counts(text.as_py())
        yield _sums(totals)

    used = texts.filter("declared <> ''")
    if codes is not None:
        used = used.filter(F.length("declared") <= max(map(len, codes), default=0))
    languages = sorted(r.declared for r in used.select("declared").distinct().collect() if codes is None or r.declared in codes)
    counted = texts.filter(F.col("declared").isin(languages)).select("text", "declared").mapInArrow(run, "language string, pair int, n long")
    place = {language: i for i, language in enumerate(languages)}
    profiles = np.full((len(PAIRS), len(languages)), -np.log(1 << 16), dtype=np.float32)
    for row in counted.groupBy("language").agg(F.collect_list(F.struct("pair", "n")).alias("pairs")).toLocalIterator():
        pairs = np.full(1 << 16, 0.5)
        for pair, n in row.pairs:
            pairs[pair] += n
        profiles[:, place[row.language]] = np.log(pairs[PAIRS] / pairs.sum())
    return Profiles(languages, profiles)


def _sums(totals: dict[str, np.ndarray]) -> pa.RecordBatch:
    seen = {language: np.flatnonzero(counts) for language, counts in totals.items()}
    return pa.RecordBatch.from_arrays([
        pa.array([language for language, pairs in seen.items() for _ in pairs], pa.string()),
        pa.array(np.concatenate([[], *seen.values()]).astype(np.int32)),
        pa.array(np.concatenate([[], *(totals[language][pairs] for language, pairs in seen.items())]).astype(np.int64)),
    ], names=["language", "pair", "n"])


def _text_evidence(texts: DataFrame, profiles: Profiles, weight: float) -> DataFrame:
    """Per text the log-likelihood of each language; pairs overlap, so each counts as ``weight`` of a pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                counts = pair_counts(text.as_py())[PAIRS]
                pairs = np.flatnonzero(counts)
                found.append((weight * (counts[pairs] @ profiles.pairs[pairs])).tolist())
            yield pa.RecordBatch.from_arrays([*batch.select(["id", "host", "declared", "mark"]).columns, pa.array(found, pa.list_(pa.float64()))],
                                             names=["id", "host", "declared", "mark", "text_evidence"])

    return texts.mapInArrow(run, f"id {dict(texts.dtypes)['id']}, host string, declared string, mark string, text_evidence array<double>")


def _zeros(n: int) -> Column:
    return F.array_repeat(F.lit(0.0), n)


def identify(texts: DataFrame, smoothing: float = 5.0, weight: float = 0.25, codes: Collection[str] | None = None) -> DataFrame:
    """``id``, ``language`` and its ``probability`` for each row of ``id``, ``host``, ``declared``, ``mark``, ``text``.

    Any of them may be null or empty; evidence that is missing speaks for no
    language, and a text without letters gets its language from the rest.  If
    no text declares a language, all languages are null.  With ``codes``, other
    declared values name no language, but still are evidence.
    """
    texts = texts.select("id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("host", "declared", "mark")], "text")
    profiles = learn_profiles(texts, codes)
    names, n = F.array(*[F.lit(x) for x in profiles.languages]).cast("array<string>"), len(profiles.languages)
    if not n:
        return texts.select("id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"))
    scored = stage(_text_evidence(texts, profiles, weight), "language-evidence")
    best = F.array_position(F.col("text_evidence"), F.array_max("text_evidence"))
    # Texts whose letters tell two languages apart; these are what the other evidence is learned from.
    guesses = scored.filter(F.array_max("text_evidence") > F.array_min("text_evidence")).withColumn("guess", best.cast("int") - 1)

    def shares(column: str) -> DataFrame:
        """For each value of the column, how many texts are in each language."""
        counts = guesses.filter(F.col(column) != "").groupBy(F.col(column).alias("of"), "guess").count()
        by_guess = counts.groupBy("of").agg(F.map_from_entries(F.collect_list(F.struct("guess", "count"))).alias("by_guess"))
        return by_guess.select(F.col("of").alias(f"{column}_of"), F.transform(
            F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.coalesce(F.element_at("by_guess", i), F.lit(0)).cast("double")).alias(f"{column}_counts"))

    corpus = guesses.groupBy("guess").count().collect()
    total = sum(r["count"] for r in corpus)
    overall = {r.guess: r["count"] for r in corpus}
    whole = F.array(*[F.lit((overall.get(i, 0) + 1) / (total + n)) for i in range(n)])
    joined = scored
    for column in ("host", "declared", "mark"):
        joined = joined.join(shares(column), F.col(column) == F.col(f"{column}_of"), "left")

    def smoothed(counts: Column, towards: Column) -> Column:
        sum_of = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.transform(F.arrays_zip(counts.alias("n"), towards.alias("p")), lambda x: (x["n"] + smoothing * x["p"]) / (sum_of + smoothing))

    def counted(column: str) -> Column:
        return F.coalesce(f"{column}_counts", _zeros(n))

    fused = (
        joined.withColumn("whole", whole)
        .withColumn("by_mark", smoothed(counted("mark"), F.col("whole")))
        .withColumn("by_host", smoothed(counted("host"), F.col("by_mark")))
        .withColumn("by_declared", smoothed(counted("declared"), F.col("whole")))
        # The host's shares are the prior.  What declaration and mark add is how far they shift the corpus' shares.
        .withColumn("evidence", F.transform("text_evidence", lambda e, i: e + F.log(F.get("by_host", i)) + F.log(
            F.get("by_declared", i) * F.get("by_mark", i) / F.get("whole", i) / F.get("whole", i))))
    )
    top = F.array_max("evidence")
    return fused.select(
        "id", F.get(names, (F.array_position("evidence", top) - 1).cast("int")).alias("language"),
        (1 / F.aggregate("evidence", F.lit(0.0), lambda a, e: a + F.exp(e - top))).alias("probability"))
