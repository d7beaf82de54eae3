"""Column helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than the ASCII white space characters.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` reads it for each array element."""
    return F.element_at(F.transform(F.array(value), body), 1)


def plain(text: str | Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def keyed(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns beside ``id`` and ``digest``, which tell a document from all others.

    Rows that agree in both ``doc_id`` and ``text`` are one document: whatever
    an operator decides holds for all of them.
    """
    return docs.select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"), plain("text").alias("text"),
        *[F.col(c) for c in columns],
    )


def join_result(docs: DataFrame, result: DataFrame, how: str = "left") -> DataFrame:
    """``row`` (a document with all its columns) beside the columns of ``result``, which has ``id`` and ``digest``."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("row_digest"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("row_digest") == F.col("digest"))
    return rows.join(result, same, how).drop("id", "digest", "row_digest")


def with_columns(joined: DataFrame, docs: DataFrame, **values: Column) -> DataFrame:
    """Unpack ``row`` and put ``values`` in: a column of the same name is replaced, others are added at the end."""
    old = [values[c].alias(c) if c in values else F.col("row").getField(c).alias(c) for c in docs.columns]
    return joined.select(*old, *[v.alias(c) for c, v in values.items() if c not in docs.columns])
