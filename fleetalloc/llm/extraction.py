"""Main text of web pages, without what a host repeats on page after page.

The markup settles most of a page: articles stay; menus, adverts, forms and the
like go.  The rest is settled by what the host's other pages say.  The words
outside of articles form one stream per page.  Prefix doubling names the run of
``RUN`` words that starts at each place, as for a suffix array over the streams
of the whole host; the suffixes with one name are an interval of it.  A run
that distinct pages have in common is boilerplate, and a block that such runs
cover goes, while unique text stays.  Articles don't take part, as a host may
well carry one article on several pages.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetalloc.llm import markup

# The code that runs in tasks ships with them, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(markup)

DOUBLINGS = 3
RUN = 2**DOUBLINGS
HOST = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


def run_names(words: list[str]) -> np.ndarray:
    """A name for the ``RUN`` words from each place on: equal runs have equal names."""
    names = np.array([xxhash.xxh64_intdigest(w) for w in words], dtype=np.uint64)
    for doubling in range(DOUBLINGS):
        step = 2**doubling
        if len(names) <= step:
            return names[:0]
        # Multiplying by odd numbers and shifting mixes the bits, so that the order of the halves counts.
        first, second = names[:-step] * np.uint64(0x9E3779B97F4A7C15), names[step:] * np.uint64(0xC2B2AE3D27D4EB4F)
        names = (first ^ first >> np.uint64(29)) + (second ^ second >> np.uint64(32))
    return names


def _blocks(pages: DataFrame) -> DataFrame:
    """``id``, ``digest`` and the ``blocks`` (text, zone) of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("zone", pa.string())]))
        for batch in batches:
            found = [[b._asdict() for b in markup.blocks(h)] for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, kind)], names=["id", "url", "digest", "blocks"])

    rows = _rows(pages)
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, url string, digest long, blocks array<struct<text: string, zone: string>>")


def _rows(pages: DataFrame) -> DataFrame:
    return pages.select(F.col("page_id").alias("id"), "url", F.xxhash64("url", "html").alias("digest"), "html")


def _runs(pages: DataFrame) -> DataFrame:
    """``host``, ``id``, ``digest``, ``page`` (equal for pages with equal streams), ``name``, ``place`` and ``open`` of all runs.

    ``open`` says whether the run has words of a block that the markup doesn't settle.
    """
    columns = [("id", None), ("url", pa.string()), ("digest", pa.int64()), ("page", pa.int64()), ("name", pa.int64()),
               ("place", pa.int32()), ("open", pa.bool_())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, names, pages, places, opens = [], [], [], [], []
            for row, page in enumerate(batch.column("html").to_pylist()):
                stream, is_open = [], []
                for block in markup.blocks(page):
                    if block.zone != "article":
                        words = block.text.split()
                        stream += words
                        is_open += [block.zone == "open"] * len(words)
                found = run_names(stream).view(np.int64)
                rows += [row] * len(found)
                names.append(found)
                pages += [xxhash.xxh64_intdigest(" ".join(stream)) >> 1] * len(found)
                places += range(len(found))
                opens += [any(is_open[i:i + RUN]) for i in range(len(found))]
            of = batch.select(["id", "url", "digest"]).take(pa.array(rows, pa.int64()))
            values = (pages, np.concatenate(names) if names else [], places, opens)
            yield pa.RecordBatch.from_arrays([*of.columns, *(pa.array(v, t) for v, (_, t) in zip(values, columns[3:], strict=True))],
                                             names=[c for c, _ in columns])

    rows = _rows(pages)
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, url string, digest long, page long, name long, place int, open boolean").select(
        F.lower(F.regexp_extract("url", HOST, 1)).alias("host"), "id", "digest", "page", "name", "place", "open")


def main_text(pages: DataFrame, min_pages: int = 3, min_covered: float = 0.5) -> DataFrame:
    """``page_id``, ``url`` and ``text``: the blocks of the main text, joined by an empty line.

    Runs count as boilerplate on ``min_pages`` pages of a host or more; pages
    with the same words outside of articles count once.  An open block goes
    when such runs cover ``min_covered`` of its words.  Null and empty pages
    have an empty text.  A null url belongs to the host without a name.
    """
    runs = _runs(pages)
    shared = (runs.groupBy("host", "name", "page").agg(F.lit(1).alias("one")).groupBy("host", "name").agg(F.count("one").alias("pages"))
              .filter(F.col("pages") >= min_pages).select(F.col("host").alias("of"), F.col("name").alias("shared")))
    covered = (runs.filter("open").join(shared, (F.col("host") == F.col("of")) & (F.col("name") == F.col("shared")))
               .select("id", "digest", F.explode(F.sequence("place", F.col("place") + RUN - 1)).alias("word"))
               .groupBy("id", "digest").agg(F.collect_set("word").alias("covered")))
    cover = covered.select(F.col("id").alias("cover_id"), F.col("digest").alias("cover_digest"), "covered")
    found = _blocks(pages).join(cover, F.col("id").eqNullSafe(F.col("cover_id")) & (F.col("digest") == F.col("cover_digest")), "left")
    return _kept_text(found, min_covered)


def _kept_text(found: DataFrame, min_covered: float) -> DataFrame:
    """Join the blocks that stay: those of articles, and the open ones that are not covered."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, covered in zip(batch.column("blocks").to_pylist(), batch.column("covered").to_pylist(), strict=True):
                repeated, at, kept = set(covered or ()), 0, []
                for block in page:
                    if block["zone"] == "article":
                        kept.append(block["text"])
                        continue
                    words = len(block["text"].split())
                    known = sum(i in repeated for i in range(at, at + words)) if repeated else 0
                    at += words
                    if block["zone"] == "open" and known < min_covered * words:
                        kept.append(block["text"])
                texts.append("\n\n".join(kept))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return found.select("id", "url", "blocks", "covered").mapInArrow(run, f"page_id {dict(found.dtypes)['id']}, url string, text string")
