"""Chat logs folded into final conversations and rendered as training text.

A log holds events, ordered by ``seq`` within a conversation:

* ``message`` opens a message (or starts it anew) with a role and its first text,
* ``delta`` adds streamed text to it,
* ``edit`` replaces its text,
* ``regenerate`` empties it for a new answer; messages that were opened after
  it until then replied to the old answer and are dropped.

All steps work within a conversation, so the texts are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetalloc.llm.text import plain

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text in which no control string can occur: a backslash goes into every ``<|``, and one more where one is already."""
    return F.regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*\|)", "<")


def fold(events: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (order in the conversation), ``role`` and ``text`` of the final messages.

    ``events`` has ``conv_id``, ``seq``, ``message`` (an id within the
    conversation), ``kind``, ``role`` and ``text``.  Null texts and roles are
    empty; an unknown or null kind counts as ``delta``.  Events with equal
    ``seq`` are taken in the order of kind and text.
    """
    own = Window.partitionBy("conv_id", "message")
    restart = F.coalesce(F.col("kind").isin("message", "edit", "regenerate"), F.lit(False))
    order = F.struct("seq", restart.alias("restart"), plain("kind").alias("kind"), plain("text").alias("text"))
    later = Window.partitionBy("conv_id").orderBy(F.col("seq").desc(), F.col("kind").desc()).rowsBetween(Window.unboundedPreceding, -1)
    kept = (
        events.select("conv_id", "message", "seq", "kind", "role", "text")
        .withColumn("opened", F.min("seq").over(own))
        .withColumn("restarted", F.max(F.when(restart, F.col("seq"))).over(own))
        # The first message that a later event makes generate anew.
        .withColumn("redone", F.min(F.when(F.col("kind") == "regenerate", F.col("opened"))).over(later))
        .withColumn("dropped", F.max(F.col("seq").eqNullSafe(F.col("opened")) & F.coalesce(F.col("redone") < F.col("opened"), F.lit(False))).over(own))
        .filter(~F.col("dropped"))
    )
    current = F.when(F.coalesce(F.col("seq") >= F.col("restarted"), F.lit(True)), order)
    return kept.groupBy("conv_id", "message").agg(
        F.min("opened").alias("place"), F.coalesce(F.max("role"), F.lit("")).alias("role"),
        F.array_join(F.transform(F.sort_array(F.collect_list(current)), lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted``, its ``turns``, and ``loss_spans``.

    A turn is ``<|im_start|>``, role, line feed, text, ``<|im_end|>``, line
    feed, with role and text escaped.  ``loss_spans`` has the start (from 0)
    and length in code points of every text that the model is trained on: what
    the assistant says.
    """
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit("\n"))
    said = escape(F.col("text"))
    before = Window.partitionBy("conv_id").orderBy("place", "message").rowsBetween(Window.unboundedPreceding, 0)
    turn = F.concat("head", "said", F.lit(f"{END}\n"))
    turns = (
        messages.withColumn("head", head).withColumn("said", said)
        .withColumn("from", F.sum(F.length(turn)).over(before) - F.length(turn) + F.length("head"))
        .select("conv_id", F.struct("place", "message", turn.alias("turn"), F.when(F.col("role") == TRAINED_ROLE, F.struct(
            F.col("from").alias("start"), F.length("said").cast("long").alias("length"))).alias("span")).alias("t"))
    )
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.size("t").cast("long").alias("turns"), F.array_join("t.turn", "").alias("formatted"),
        F.array_compact("t.span").alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """Role, line feed and text of each turn, read back from a rendered conversation."""
    tail = len(END) + 1
    turns = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda turn: turn != "")
    return F.transform(turns, lambda turn: unescape(F.substring(turn, F.lit(1), F.length(turn) - tail)))


def read_trained(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, read back from a rendered conversation."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
