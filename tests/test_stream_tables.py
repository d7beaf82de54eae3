"""Streams over tables of several part files, exact integers, restarts, and column order."""

import os

import pytest
from pyspark.sql import functions as F

from fleetalloc.operators import backlog as bl
from fleetalloc.operators import capacity as cap
from fleetalloc.operators.allocation import allocate
from fleetalloc.plans import queries
from fleetalloc.session import shared_dir
from fleetalloc.sources.envelopes import read_batches
from fleetalloc.sources.tables import read_input, stream_input
from fleetalloc.streaming import jobs

STREAMS = {
    "allocate_stream_best_fit": "task_records", "allocate_stream_least_loaded": "task_records",
    "submission_stream_intake": "submissions", "tasks_append_stream_table": "task_arrivals",
    "ledger_headroom_stream_table": "decisions",
}


@pytest.mark.parametrize("job", STREAMS)
def test_part_files_give_the_rows_of_a_single_file(spark, data_root, tmp_path, job):
    source = f"{data_root}/odd"
    for table in {"task_records", "server_inventory", STREAMS[job]}:
        read_input(spark, source, table).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    whole, parts = getattr(jobs, job)(spark, source), getattr(jobs, job)(spark, str(tmp_path))
    assert parts.columns == whole.columns and parts.count() == whole.count() > 0
    assert parts.exceptAll(whole).count() == 0


def test_headroom_stream_has_the_snapshots_columns(spark, data_root):
    got = jobs.ledger_headroom_stream_table(spark, f"{data_root}/odd")
    assert got.columns == queries.capacity_snapshot(spark, f"{data_root}/odd").columns


def test_large_integers_stay_exact_beside_nulls(spark, data_root, tmp_path):
    big = 2**53 + 1
    tasks = read_input(spark, f"{data_root}/odd", "task_records").where("pool_id IS NOT NULL").dropDuplicates(["seq"]).limit(4)
    rows = tasks.withColumn("pool_id", F.lit(1).cast("bigint")).withColumn("cpu_required", F.when(F.col("seq") % 2 == 0, big))
    rows.coalesce(1).write.parquet(f"{tmp_path}/in")
    room = cap.headroom(read_input(spark, f"{data_root}/odd", "server_inventory"))
    got = jobs.allocate_stream(spark, stream_input(spark, f"{tmp_path}/in", "task_records"), room, "best_fit", f"{tmp_path}/work")
    expected = allocate(rows, room, "best_fit")
    assert {(r.seq, r.cpu_required) for r in got.collect()} == {(r.seq, r.cpu_required) for r in expected.collect()}
    assert {r.cpu_required for r in got.collect()} <= {big, None}


def test_append_goes_on_after_a_restart_with_a_grown_backlog(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    arrivals = bl.clean_arrivals(read_input(spark, source, "task_arrivals")).select(read_input(spark, source, "task_arrivals").columns)
    half = arrivals.agg(F.percentile_approx("arrival_seq", 0.5)).first()[0]
    backlog = queries.backlog(spark, source)
    arrivals.where(F.col("arrival_seq") <= half).write.parquet(f"{tmp_path}/in")
    jobs.tasks_append_stream(spark, backlog, stream_input(spark, f"{tmp_path}/in", "task_arrivals"), f"{tmp_path}/work")
    grown = backlog.withColumn("seq", F.col("seq") + 1000).unionByName(backlog)
    arrivals.where(F.col("arrival_seq") > half).write.mode("append").parquet(f"{tmp_path}/in")
    again = jobs.tasks_append_stream(spark, grown, stream_input(spark, f"{tmp_path}/in", "task_arrivals"), f"{tmp_path}/work")
    assert again.count() == backlog.count() + arrivals.count() == again.select("pool_id", "seq").distinct().count()
    expected = queries.tasks_append(spark, source)
    assert again.select("pool_id", "seq", "task_id").exceptAll(expected.select("pool_id", "seq", "task_id")).count() == 0


def test_idle_servers_do_not_depend_on_ansi_mode(spark, data_root):
    inventory = read_input(spark, f"{data_root}/odd", "server_inventory")
    strict = cap.idle_servers(inventory).count(), cap.headroom(inventory).agg(F.min("n_tasks"), F.sum("n_tasks")).first()
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        relaxed = cap.idle_servers(inventory).count(), cap.headroom(inventory).agg(F.min("n_tasks"), F.sum("n_tasks")).first()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert relaxed == strict and strict[1][0] == 0


def test_envelopes_are_read_strictly(spark):
    # Deliberately broken request bodies, made up for the test.
    item = '{"task_id": "a", "priority": 1}'
    good = {1: f'{{"tasks": [{item}]}}', 2: '{"tasks": [{"task_id": "a", "note": 1, "note": 2, "priority": 1}], "more": {}}',
            3: ' {"tasks": [' + ",".join([item] * 3) + "]}\n"}
    bad = {10: f'{{"tasks": [{item}]}} junk', 11: f'{{"tasks": [{item}]}}{{"tasks": []}}', 12: f'{{"tasks": [{item}]', 13: "", 14: None,
           15: "[]", 16: '{"tasks": 1}', 17: '{"tasks": null}', 18: "{}", 19: "null", 20: f'{{"tasks": [{item}]}}, "e": 1, "x": {{}}',
           21: f'{{"tasks": [{item}]}}, 1]'}
    rows, quarantine = read_batches(spark.createDataFrame([*good.items(), *bad.items()], "batch_id long, body string"))
    assert sorted(r.batch_id for r in rows.collect()) == [1, 2, 3, 3, 3]
    assert {(r.task_id, r.priority) for r in rows.collect()} == {("a", 1)}
    assert {r.batch_id for r in quarantine.collect()} == set(bad)


@pytest.mark.parametrize("job", ["append", "headroom", "placement"])
def test_a_long_stream_keeps_few_versions(spark, data_root, tmp_path, job):
    table = {"append": "task_arrivals", "headroom": "decisions", "placement": "task_records"}[job]
    read_input(spark, f"{data_root}/odd", table).limit(400).repartition(8).write.parquet(f"{tmp_path}/in")
    stream, work = stream_input(spark, f"{tmp_path}/in", table, max_files_per_trigger=1), f"{tmp_path}/work"
    inventory, staged = read_input(spark, f"{data_root}/odd", "server_inventory"), set(os.listdir(shared_dir(spark).removeprefix("file:")))
    if job == "append":
        jobs.tasks_append_stream(spark, queries.backlog(spark, f"{data_root}/odd"), stream, work)
        kept = f"{work}/last-seq"
    elif job == "headroom":
        jobs.ledger_headroom_stream(spark, inventory, stream, work)
        kept = f"{work}/headroom"
    else:
        jobs.allocate_stream(spark, stream, cap.headroom(inventory), "best_fit", work)
        kept = f"{work}/headroom"
    assert len(os.listdir(f"{work}/checkpoint/commits")) >= 16  # eight files and their check sums
    assert len(os.listdir(kept)) == 2
    assert set(os.listdir(shared_dir(spark).removeprefix("file:"))) == staged
