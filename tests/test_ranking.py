"""The skew-safe ranking equals a plain window, however many partitions there are."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetalloc.operators.ranking import rank_within, run_offsets


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for seq in range(1, 3001):
        # One hot group holds about a third of the rows; keys repeat and are often null.
        g = 1 if rnd.random() < 0.34 else rnd.randint(2, 40)
        k = None if rnd.random() < 0.1 else rnd.randint(-2, 4)
        t = None if rnd.random() < 0.1 else rnd.choice(["2026-02-01 00:00:00", "2026-02-01 01:00:00"])
        data.append((g, seq * 3 - 5000, k, t))
    return spark.createDataFrame(data, "g bigint, s bigint, k bigint, t string").withColumn(
        "t", F.col("t").cast("timestamp_ntz"))


@pytest.fixture(params=[1, 7, 40])
def partitions(spark, request):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    # Small partitions would be merged into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)


@pytest.mark.parametrize("group", [["g"], []])
@pytest.mark.parametrize("keys,desc", [
    ([("k", "desc_nulls_last")], True),
    ([("t", "asc_nulls_last")], True),
    ([("k", "desc_nulls_last"), ("t", "desc_nulls_first")], False),
    ([], False),
])
def test_equals_row_number(rows, partitions, group, keys, desc):
    got = rank_within(rows, group, keys, "s", tiebreak_desc=desc)
    order = [getattr(F.col(c), d)() for c, d in keys] + [F.col("s").desc() if desc else F.col("s").asc()]
    expected = rows.withColumn("position", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    as_map = lambda df: {r["s"]: r["position"] for r in df.select("s", "position").collect()}
    assert as_map(got) == as_map(expected)


def test_null_groups_are_ranked_too(spark):
    rows = spark.createDataFrame([(None, 3), (None, 1), (5, 2)], "g long, s long")
    assert {(r.s, r.position) for r in rank_within(rows, ["g"], [], "s").collect()} == {(1, 1), (3, 2), (2, 1)}


def test_summed_table_does_not_grow_with_distinct_keys(spark):
    placed = spark.range(0, 50_000, numPartitions=8).selectExpr("id div 30000 AS g", "monotonically_increasing_id() AS _place")
    assert run_offsets(placed, ["g"]).count() == 9
