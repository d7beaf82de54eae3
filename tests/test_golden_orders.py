"""Hand-traced orders: ties reverse, chained sorts invert the earlier key, merges put the right side first."""

from pyspark.sql import functions as F

from fleetalloc.operators.backlog import deadline_then_priority, merge_ranked, sort_by_deadline, sort_by_priority

# Six tasks in backlog order as id(priority, deadline day).
TASKS = [("A", 2, 30), ("B", 5, 10), ("C", 2, 10), ("D", 5, 20), ("E", 1, 30), ("F", 2, 10)]


def _tasks(spark):
    rows = [(0, seq, tid, p, f"2026-01-{d:02d} 00:00:00") for seq, (tid, p, d) in enumerate(TASKS, 1)]
    return spark.createDataFrame(rows, "pool_id bigint, seq bigint, task_id string, priority bigint, d string") \
        .withColumn("deadline", F.col("d").cast("timestamp_ntz")).drop("d")


def _order(df):
    return [r["task_id"] for r in df.orderBy("position").collect()]


def test_priority_ties_latest_first(spark):
    assert _order(sort_by_priority(_tasks(spark))) == ["D", "B", "F", "C", "A", "E"]


def test_deadline_ties_latest_first(spark):
    assert _order(sort_by_deadline(_tasks(spark))) == ["F", "C", "B", "D", "E", "A"]


def test_deadline_then_priority(spark):
    assert _order(deadline_then_priority(_tasks(spark))) == ["D", "B", "A", "C", "F", "E"]


def test_sorting_twice_flips_ties_back(spark):
    once = sort_by_priority(_tasks(spark)).drop("seq").withColumnRenamed("position", "seq")
    assert _order(sort_by_priority(once)) == ["B", "D", "A", "C", "F", "E"]


def test_empty_and_single_row_backlogs(spark):
    t = _tasks(spark)
    assert sort_by_priority(t.limit(0)).count() == 0
    assert [r["position"] for r in sort_by_deadline(t.where("task_id = 'A'")).collect()] == [1]


def _side(spark, names):
    """A ranked side given in its own order: ids fall along the list, as ranked rows' ids do on ties."""
    by_id = {tid: (p, d) for tid, p, d in TASKS}
    rows = [(0, len(names) - i, n, by_id[n][0], f"2026-01-{by_id[n][1]:02d} 00:00:00")
            for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "pool_id bigint, id bigint, task_id string, priority bigint, d string") \
        .withColumn("deadline", F.col("d").cast("timestamp_ntz")).drop("d")


def test_merge_by_priority_right_side_first(spark):
    merged = merge_ranked(_side(spark, ["B", "A", "C"]), _side(spark, ["D", "F", "E"]), "priority", "desc_nulls_last")
    assert _order(merged) == ["D", "B", "F", "A", "C", "E"]


def test_merge_by_deadline_right_side_first(spark):
    merged = merge_ranked(_side(spark, ["B", "C", "A"]), _side(spark, ["F", "D", "E"]), "deadline", "asc_nulls_last")
    assert _order(merged) == ["F", "B", "C", "D", "E", "A"]
