"""The writing jobs produce the tables their computations describe."""

import json

import pytest

from fleetalloc.plans import jobs, queries
from fleetalloc.sources.tables import read_input
from tests.helpers import rows_of_spark


@pytest.fixture()
def out(tmp_path):
    return str(tmp_path / "out")


def test_tasks_ingest_writes_backlog_and_quarantine(spark, data_root, out):
    d = f"{data_root}/odd"
    paths = jobs.run_tasks_ingest(spark, d, out)
    assert rows_of_spark(spark.read.parquet(paths["tasks"])) == rows_of_spark(queries.tasks_ingest(spark, d))
    raw = spark.read.parquet(f"{d}/task_records.parquet")
    assert spark.read.parquet(paths["quarantine"]).count() == raw.where("pool_id is null").count()


def test_allocation_writes_audit(spark, data_root, out):
    d = f"{data_root}/odd"
    paths = jobs.run_allocate_best_fit(spark, d, out)
    audit = spark.read.parquet(paths["audit"])
    assert rows_of_spark(audit) == rows_of_spark(queries.best_fit_audit(spark, d))


def test_envelopes_are_one_json_per_line(spark, data_root, out):
    d = f"{data_root}/odd"
    paths = jobs.run_task_batches_write(spark, d, out)
    lines = [r.value for r in spark.read.text(paths["envelopes"]).collect()]
    expected = {r["json"] for r in queries.task_batches_write(spark, d).collect()}
    assert set(lines) == expected
    assert all("tasks" in json.loads(line) for line in lines)


def test_headroom_after_writes_ledger_and_headroom(spark, data_root, out):
    d = f"{data_root}/odd"
    paths = jobs.run_headroom_after(spark, d, out, "least_loaded")
    assert rows_of_spark(spark.read.parquet(paths["headroom"])) == rows_of_spark(
        queries.headroom_after_least_loaded(spark, d))


def test_map_upsert_keeps_untouched_keys(spark, data_root, out):
    d = f"{data_root}/odd"
    stored = jobs.run_allocation_map_upsert(spark, d, out)["allocation_map"]
    again = jobs.run_allocation_map_upsert(spark, d, out + "-2", stored_map=stored)["allocation_map"]
    first, second = rows_of_spark(spark.read.parquet(stored)), rows_of_spark(spark.read.parquet(again))
    # A second merge of the same run changes only the marks of keys it had already set.
    assert {r[:3] for r in first} == {r[:3] for r in second}


@pytest.mark.parametrize(("job", "tables"), [
    ("servers_unnest", {"assignments": "servers_unnest"}),
    ("capacity_snapshot", {"headroom": "capacity_snapshot"}),
    ("allocate_least_loaded", {"results": "least_loaded_results"}),
    ("headroom_after_best_fit", {"headroom": "headroom_after_best_fit"}),
    ("assign_tasks", {"assignments": "assign_tasks"}),
    ("inventory_update", {"server_inventory": "inventory_update"}),
    ("task_batches_read", {"items": "task_batches_read"}),
    ("submission_intake", {"parsed": "submissions_parse", "listing": "submission_intake"}),
    ("tasks_append", {"tasks": "tasks_append"}),
])
def test_written_tables_hold_the_queries_rows(spark, data_root, out, job, tables):
    source = f"{data_root}/odd"
    paths = jobs.JOBS[job](spark, source, out)
    for table, query in tables.items():
        written, expected = spark.read.parquet(paths[table]), getattr(queries, query)(spark, source)
        assert written.columns == expected.columns and written.count() == expected.count() > 0
        assert written.exceptAll(expected).count() == 0


def test_sorted_envelopes_are_written_as_lines(spark, data_root, out):
    source = f"{data_root}/odd"
    paths = jobs.run_envelope_priority_sort(spark, source, out)
    lines = sorted(r.value for r in spark.read.text(paths["sorted"]).collect())
    assert lines == sorted(r["json"] for r in queries.envelope_priority_sort(spark, source).collect())
    batches = read_input(spark, source, "envelopes").select("batch_id").distinct().count()
    quarantined = spark.read.parquet(paths["quarantine"]).select("batch_id").distinct().count()
    assert len(lines) + quarantined == batches


def test_a_stream_job_goes_on_where_it_stopped(spark, data_root, tmp_path, out):
    source, inbox = f"{data_root}/odd", f"{tmp_path}/in"
    read_input(spark, source, "server_inventory").write.parquet(f"{inbox}/server_inventory.parquet")
    for part in "seq % 2 = 0", "seq % 2 = 1":
        read_input(spark, source, "task_records").where(part).write.mode("append").parquet(f"{inbox}/task_records.parquet")
        work = jobs.run_stream(spark, inbox, out, "allocate_stream_best_fit")["allocate_stream_best_fit"]
    placed = [r.seq for r in spark.read.parquet(f"{work}/allocations").select("seq").collect()]
    assert sorted(placed) == sorted(r.seq for r in queries.backlog(spark, source).select("seq").collect())


def test_any_job_can_be_written(spark, data_root, out):
    d = f"{data_root}/odd"
    assert "priority_first_best_fit" in jobs.QUERY_JOBS and "deadline_first_least_loaded" in jobs.QUERY_JOBS
    path = jobs.run_query(spark, d, out, "deadline_first_best_fit")["deadline_first_best_fit"]
    assert rows_of_spark(spark.read.parquet(path)) == rows_of_spark(queries.deadline_first_best_fit(spark, d))


def test_command_line_runner(data_root, tmp_path):
    import os
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    done = subprocess.run(
        [sys.executable, "-m", "fleetalloc.plans.jobs", "tasks_append", f"{data_root}/odd", str(tmp_path / "out")],
        env=env, cwd=str(tmp_path), capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    written = dict(line.split("\t") for line in done.stdout.strip().splitlines())
    assert set(written) == {"tasks"} and os.path.isdir(written["tasks"])
    # Intermediate tables are gone.
    assert os.listdir(tmp_path / "out") == ["tasks"]
