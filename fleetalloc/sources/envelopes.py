"""JSON request envelopes: ``{"tasks": [{"task_id": ..., "priority": ...}, ...]}``.

Writing builds the text from string built-ins so the bytes are fixed: keys in
the order ``task_id``, ``priority``; no white space; only the quote, the
backslash and control characters escaped (lower-case ``\\u00xx``).

Reading parses each body into a VARIANT, which keeps the JSON type of every
value: a priority counts only when it is a JSON integer that fits 64 bits and
a task id only when it is a JSON string.  Both are per-row expressions, so
neither direction shuffles item rows; only copied envelopes are dropped by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetalloc.functions.text import envelope_json, task_item_json
from fleetalloc.operators.submissions import parse_submissions

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# The parser refuses numbers of more than 1,000 digits.
_LONG_NUMBER = "[0-9]{101}"
_STRING_OR_LONG_NUMBER = r'(?s)("(?:[^"\\]++|\\.)*+")|([0-9]{100})[0-9]++'


def write_batches(submissions: DataFrame) -> DataFrame:
    """One envelope per ``batch_id``, items in ascending ``seq``, nulls kept."""
    parsed = parse_submissions(submissions)
    items = parsed.groupBy("batch_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", task_item_json("task_id", "priority").alias("j")))).alias("_i")
    )
    return items.select("batch_id", envelope_json(F.transform("_i", lambda e: e["j"])).alias("json"))


def _readable(body: Column) -> Column:
    """The body with digits after the 100th of a number left out.

    Such a number is no 64-bit integer either way.  Digits in strings stay.
    """
    return F.when(body.rlike(_LONG_NUMBER), F.regexp_replace(body, _STRING_OR_LONG_NUMBER, "$1$2")).otherwise(body)


def _items(body: Column) -> Column:
    """The tasks array as variants, or null when the body is not an envelope.

    The body becomes a field of a larger object whose last field is read too:
    text after the body, or a body that is cut short, makes that object invalid.
    A body that would add fields to that object is no single element of an array.
    Unlike a variant of the whole body, this has no size limit.
    """
    whole = F.from_json(F.concat(F.lit('{"b":'), body, F.lit(',"e":1}')), "b struct<tasks: array<variant>>, e int")
    single = F.json_array_length(F.concat(F.lit("["), body, F.lit(",1]"))) == 2
    return F.when(single & (whole["e"] == 1), whole["b"]["tasks"])


def _item_fields(item: Column) -> tuple[Column, Column]:
    tid = F.variant_get(item, "$.task_id", "variant")
    pri = F.variant_get(item, "$.priority", "variant")
    task_id = F.when(F.schema_of_variant(tid) == "STRING", F.variant_get(tid, "$", "string"))
    priority = F.when(F.schema_of_variant(pri).isin(_INTEGER_TYPES), F.try_variant_get(pri, "$", "bigint"))
    return task_id, priority


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Envelopes counted once per ``batch_id``, with their items as an array of structs.

    ``items`` is null for a body that is null, not valid JSON, or has no
    ``tasks`` array.  Spark's parser sets limits: a body with more than 1,000
    levels of nesting, or a key of more than 50,000 characters, counts as not valid.
    """
    unique = envelopes.dropDuplicates(["batch_id"])
    tasks = _items(_readable(F.col("body")))

    def item(x):
        task_id, priority = _item_fields(x)
        return F.struct(task_id.alias("task_id"), priority.alias("priority"))

    return unique.select("batch_id", "body", F.transform(tasks, item).alias("items"))


def read_batches(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(item rows, quarantine).

    One row per item of a valid envelope, ``seq`` its 0-based array position;
    extra keys, key order, layout and escapes do not matter.  The quarantine
    holds ``batch_id`` and ``body`` of every envelope that is not valid.
    """
    parsed = parse_envelopes(envelopes)
    rows = parsed.where(F.col("items").isNotNull()).select(
        "batch_id", F.posexplode("items").alias("seq", "it")
    ).select("batch_id", F.col("seq").cast("bigint").alias("seq"), "it.task_id", "it.priority")
    quarantine = parsed.where(F.col("items").isNull()).select("batch_id", "body")
    return rows, quarantine


def sort_envelopes(envelopes: DataFrame) -> DataFrame:
    """Each valid envelope rewritten with its items by priority, highest first.

    Null priorities go last; equal priorities put the later array position
    first, the same tie order as the backlog rankings.  Sorting happens inside
    each row with ``array_sort``, so no item row is shuffled.
    """
    parsed = parse_envelopes(envelopes).where(F.col("items").isNotNull())
    indexed = F.transform("items", lambda x, i: F.struct(
        x["task_id"].alias("task_id"), x["priority"].alias("priority"), i.alias("pos")
    ))

    def cmp(a, b):
        # Negative when a sorts before b.
        ap, bp = a["priority"], b["priority"]
        by_null = F.when(ap.isNull() & bp.isNotNull(), 1).when(ap.isNotNull() & bp.isNull(), -1)
        by_priority = F.when(ap > bp, -1).when(ap < bp, 1)
        by_pos = F.when(a["pos"] > b["pos"], -1).when(a["pos"] < b["pos"], 1).otherwise(0)
        return F.coalesce(by_null, by_priority, by_pos)

    ordered = F.array_sort(indexed, cmp)
    items = F.transform(ordered, lambda x: task_item_json(x["task_id"], x["priority"]))
    return parsed.select("batch_id", envelope_json(items).alias("json"))
