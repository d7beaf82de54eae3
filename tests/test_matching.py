"""The list of servers that could take each task."""

from itertools import groupby

from pyspark.sql import functions as F

from fleetalloc.operators.matching import available_servers


def test_pairs_come_pool_by_pool(spark):
    pools, per_pool = 40, 25
    # The pools' tasks arrive in turn; server k of a pool has k CPUs free.
    backlog = spark.range(pools * per_pool).select(
        (F.col("id") % pools).alias("pool_id"), F.col("id").alias("seq"), F.format_string("task-%d", "id").alias("task_id"),
        F.lit(2).cast("bigint").alias("cpu_required"), F.lit(1).cast("bigint").alias("memory_required"),
    )
    room = spark.range(pools * 5).select(
        (F.col("id") % pools).alias("pool_id"), F.format_string("server-%d", "id").alias("server_id"), F.col("id").alias("server_seq"),
        F.floor(F.col("id") / pools).alias("cpu_free"), F.lit(1).cast("bigint").alias("memory_free"), F.lit(0).cast("bigint").alias("cpu_used"),
    )
    rows = available_servers(backlog, room).select(F.spark_partition_id().alias("part"), "pool_id", "seq", "server_seq").collect()

    assert sorted((r.seq, r.server_seq) for r in rows) == [
        (seq, seq % pools + pools * k) for seq in range(pools * per_pool) for k in (2, 3, 4)
    ]
    runs = [key for key, _ in groupby(rows, key=lambda r: (r.part, r.pool_id))]
    assert len(runs) == len(set(runs)) == pools
