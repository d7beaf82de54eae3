"""Form submissions: priority parse, list labels and per-batch order.

A batch is one browser session's list of entered tasks.  Its priority field
is free text that the form reads with an integer parse; its list shows
``'<id> - Priority: <p>'`` lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetalloc.functions.text import parse_priority, priority_label
from fleetalloc.operators.ranking import rank_within


def parse_submissions(submissions: DataFrame) -> DataFrame:
    """Columns copied plus ``priority``: the leading integer of ``priority_text``, else null."""
    return submissions.select(
        "batch_id", "seq", "task_id", "priority_text", parse_priority("priority_text").alias("priority")
    )


def labelled(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("label", priority_label("task_id", "priority"))


def intake(submissions: DataFrame) -> DataFrame:
    """Parsed and labelled submissions, numbered in entry order per batch."""
    parsed = labelled(parse_submissions(submissions))
    ranked = rank_within(parsed, ["batch_id"], [], "seq")
    return ranked.select("batch_id", "seq", "position", "task_id", "priority", "label")


def priority_listing(submissions: DataFrame) -> DataFrame:
    """Each batch ranked by parsed priority, highest first, nulls last, ties latest first."""
    parsed = labelled(parse_submissions(submissions))
    ranked = rank_within(parsed, ["batch_id"], [("priority", "desc_nulls_last")], "seq",
                         tiebreak_desc=True)
    return ranked.select("batch_id", "seq", "position", "task_id", "priority", "label")


def stream_intake(submissions: DataFrame) -> DataFrame:
    """Row-at-a-time intake (no position), usable on a streaming DataFrame."""
    parsed = labelled(parse_submissions(submissions))
    return parsed.select("batch_id", "seq", "task_id", "priority", "label")
