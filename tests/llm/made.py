"""Small made-up documents for the tests of the text operators."""

import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # Names that operators use for columns of their own.
    T.StructField("size", T.StringType()), T.StructField("id", T.StringType()), T.StructField("kept", T.StringType()),
])


def documents(spark, rows):
    """``rows``: (doc_id, text, source)."""
    return spark.createDataFrame(
        [(i, text, "en", source, len(text) if text is not None else None, "s", "i", "k") for i, text, source in rows], DOCUMENTS)


def _word(k: int) -> str:
    return "".join("bdfgklmnprstvz"[d] + "aeiou"[d % 5] for d in (k // 196 % 14, k // 14 % 14, k % 14))


def prose(seed: int, n_words: int, vocabulary: int = 3000, line: int = 12) -> str:
    """Invented words in lines of varying length."""
    draw, lines, left = random.Random(seed), [], n_words
    while left > 0:
        n = min(left, draw.randint(1, line))
        lines.append(" ".join(_word(draw.randrange(vocabulary)) for _ in range(n)))
        left -= n
    return "\n".join(lines)


# Rows that every operator must take: nulls, an empty text, white space only, a repeated row, a repeated id.
ODD = [(None, "a text without an id", "a"), (901, None, "a"), (902, "", None), (903, " \t\n \x0b", "b"),
       (904, "twice the same row", "b"), (904, "twice the same row", "b"), (904, "another text, same id", None)]
