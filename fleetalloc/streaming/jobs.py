"""Streaming jobs: each reads an input table as a stream and appends to a sink table.

Every job keeps its checkpoint and its sink below one work folder, so
stopping and starting it again with the same folder resumes where it
stopped: the source offsets, the state and the sink's commit log live in the
checkpoint, and sinks are either Spark's exactly-once file sink or batch
writes keyed by micro-batch id that a replay overwrites instead of
duplicating.

``run`` drives a query with the ``availableNow`` trigger (everything present
now, in bounded micro-batches, then stop), which is how a scheduled job would
run it; a long-running deployment would use a processing-time trigger
instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetalloc.operators import backlog as bl
from fleetalloc.operators import capacity as cap
from fleetalloc.operators.allocation import allocate
from fleetalloc.operators.ranking import rank_within
from fleetalloc.operators.submissions import stream_intake
from fleetalloc.session import Versions, complete_tables, new_work_dir, passing_tables, stage_once
from fleetalloc.sources.tables import read_input, stream_table


def run(query_df: DataFrame, sink: str, checkpoint: str) -> None:
    """Append ``query_df`` to the Parquet table at ``sink`` until the input is drained."""
    q = (
        query_df.writeStream.format("parquet").outputMode("append")
        .option("path", sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()


# ---------------------------------------------------------------- placement

PLACED = ("pool_id bigint, seq bigint, task_id string, cpu_required bigint, memory_required bigint, "
          "arrived_at timestamp_ntz, server_id string")


def allocate_stream(spark: SparkSession, tasks: DataFrame, room: DataFrame, policy: str, work: str) -> DataFrame:
    """Place streaming task records; returns all decisions once the input is drained.

    Records without a pool are dropped and a ``seq`` seen again is ignored.
    Each micro-batch is placed as a batch job would place it, per pool in
    ascending ``(arrived_at, seq)``, on the capacity that earlier ones left.
    Decisions once made stand, so a late task gets what is left when it comes.
    A micro-batch writes its decisions, and the headroom after them, under its
    own batch id, so a replayed one rewrites both.  ``room`` is written when
    the stream first starts; later starts with the same work folder go on from
    the last headroom.
    """
    first = stage_once(room, "room", work)
    clean = tasks.where(F.col("pool_id").isNotNull()).dropDuplicates(["seq"])
    decisions, versions = f"{work}/allocations", Versions(spark, f"{work}/headroom")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        previous = versions.latest(before=batch_id)
        free = first if previous is None else spark.read.parquet(previous)
        path = f"{decisions}/batch_id={batch_id}"
        order = [("arrived_at", "asc_nulls_last"), ("seq", "asc_nulls_last")]
        allocate(batch, free, policy, keep=["arrived_at"], sort=order).write.mode("overwrite").parquet(path)
        added = cap.added_load(spark.read.schema(PLACED).parquet(path))
        versions.write(cap.with_load(free, added), batch_id)

    q = (
        clean.writeStream.outputMode("append").foreachBatch(write_batch)
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    batches = complete_tables(spark, decisions)
    if not batches:
        return spark.createDataFrame([], PLACED)
    return spark.read.schema(PLACED).parquet(*[f"{decisions}/{b}" for b in batches])


# ---------------------------------------------------------------- submissions

def submission_stream(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Parse and label streaming submissions; each row is written exactly once."""
    run(stream_intake(stream), f"{work}/intake", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/intake")


# ---------------------------------------------------------------- appends

APPENDED_COLUMNS = ["pool_id", "seq", "arrival_seq", "task_id", "cpu_required", "memory_required",
                    "priority", "deadline", "status"]


def tasks_append_stream(spark: SparkSession, backlog: DataFrame, stream: DataFrame, work: str) -> DataFrame:
    """Append arrivals to the backlog as they stream in.

    Arrivals without a pool are dropped and an ``arrival_seq`` seen again is
    ignored.  Each micro-batch numbers its arrivals after the last ``seq`` of
    their pool and writes them, and the pools' new last ``seq``, under its own
    batch id, so a replayed batch rewrites its rows.  The backlog and its last
    ``seq`` are written when the stream first starts; a later start with the
    same work folder goes on from there, whatever the backlog holds by then.
    """
    base = stage_once(backlog.withColumn("arrival_seq", F.lit(None).cast("bigint")).select(APPENDED_COLUMNS), "backlog", work)
    first = stage_once(base.groupBy("pool_id").agg(F.max("seq").alias("last_seq")), "backlog-seq", work)
    clean = stream.where(F.col("pool_id").isNotNull()).dropDuplicates(["arrival_seq"]).drop("arrived_at")
    appended, last_seqs = f"{work}/appended", Versions(spark, f"{work}/last-seq")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        previous = last_seqs.latest(before=batch_id)
        last = first if previous is None else spark.read.parquet(previous)
        with passing_tables(spark):
            numbered = rank_within(batch, ["pool_id"], [], "arrival_seq").join(last, "pool_id", "left")
            (numbered.withColumn("seq", F.coalesce("last_seq", F.lit(-1)) + F.col("position")).withColumn("status", F.lit("pending"))
             .select(APPENDED_COLUMNS).write.mode("overwrite").parquet(f"{appended}/batch_id={batch_id}"))
        counts = batch.groupBy("pool_id").agg(F.count(F.lit(1)).alias("added"))
        last_seqs.write(last.join(counts, "pool_id", "full_outer").select(
            "pool_id", (F.coalesce("last_seq", F.lit(-1)) + F.coalesce("added", F.lit(0))).alias("last_seq")), batch_id)
        batch.unpersist()

    q = (
        clean.writeStream.outputMode("append").foreachBatch(write_batch)
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    batches = complete_tables(spark, appended)
    if not batches:
        return base
    return base.unionByName(spark.read.parquet(*[f"{appended}/{b}" for b in batches]).select(APPENDED_COLUMNS))


# ---------------------------------------------------------------- headroom from decisions

def ledger_headroom_stream(spark: SparkSession, inventory: DataFrame, stream: DataFrame, work: str) -> DataFrame:
    """Keep per-server load and headroom current as placement decisions stream in.

    Accepted decisions naming a server of their pool are summed per server in
    a streaming aggregation (checkpointed state, one row per server).  Each
    micro-batch writes a new version of the headroom table under its own
    batch id, so a replay overwrites rather than double counts; the newest
    complete version is the current headroom.
    """
    # The fleet's keys and snapshot are written once when the stream starts;
    # every micro-batch reads these small tables instead of the inventory.
    snapshot = stage_once(cap.headroom(inventory), "snapshot", work)
    servers = snapshot.select("pool_id", "server_id")
    totals = (
        stream.where(F.col("server_id").isNotNull())
        .join(servers, on=["pool_id", "server_id"], how="inner")
        .groupBy("pool_id", "server_id")
        .agg(F.count(F.lit(1)).alias("added_tasks"),
             F.coalesce(F.sum("cpu_required"), F.lit(0).cast("bigint")).alias("added_cpu"),
             F.coalesce(F.sum("memory_required"), F.lit(0).cast("bigint")).alias("added_memory"))
    )
    versions = Versions(spark, f"{work}/headroom")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Update mode hands over the running totals of the servers this batch
        # touched.  The new version is the previous one with those servers'
        # rows recomputed from the snapshot, so a batch costs one fleet-sized
        # table however long the stream has run, and a replayed batch rewrites
        # its own version.
        batch.persist()
        previous = versions.latest(before=batch_id)
        base = snapshot if previous is None else spark.read.parquet(previous)
        updated = cap.with_load(snapshot.join(batch.select("pool_id", "server_id"), ["pool_id", "server_id"]), batch)
        kept = base.join(batch.select("pool_id", "server_id"), ["pool_id", "server_id"], "left_anti")
        versions.write(kept.unionByName(updated).select(cap.HEADROOM_COLUMNS), batch_id)
        batch.unpersist()

    q = (
        totals.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    current = versions.latest()
    # No decision arrived: the headroom is the snapshot.
    return snapshot if current is None else spark.read.parquet(current)


# ---------------------------------------------------------------- jobs over a data folder

def _room(spark, data_dir):
    return cap.headroom(read_input(spark, data_dir, "server_inventory"))


def allocate_stream_best_fit(spark, data_dir, work=None):
    return allocate_stream(spark, stream_table(spark, data_dir, "task_records"), _room(spark, data_dir),
                           "best_fit", work or new_work_dir(spark, "allocate-stream-best-fit"))


def allocate_stream_least_loaded(spark, data_dir, work=None):
    return allocate_stream(spark, stream_table(spark, data_dir, "task_records"), _room(spark, data_dir),
                           "least_loaded", work or new_work_dir(spark, "allocate-stream-least-loaded"))


def submission_stream_intake(spark, data_dir, work=None):
    return submission_stream(spark, stream_table(spark, data_dir, "submissions"),
                             work or new_work_dir(spark, "submission-stream"))


def tasks_append_stream_table(spark, data_dir, work=None):
    b = bl.ingest_tasks(read_input(spark, data_dir, "task_records"))[0]
    return tasks_append_stream(spark, b, stream_table(spark, data_dir, "task_arrivals"),
                               work or new_work_dir(spark, "tasks-append-stream"))


def ledger_headroom_stream_table(spark, data_dir, work=None):
    return ledger_headroom_stream(spark, read_input(spark, data_dir, "server_inventory"),
                                  stream_table(spark, data_dir, "decisions"),
                                  work or new_work_dir(spark, "ledger-headroom-stream"))
