"""Jobs that write their tables: what a scheduler runs.

Each ``run_<job>(spark, data_dir, out_dir)`` reads the input tables from
``data_dir``, computes the job and writes every table the job produces below
``out_dir`` (Parquet unless noted), then returns the paths it wrote.  Every
other job of ``queries`` (placement in priority or deadline order, the
candidate and ranking reports...) is written as one table by ``run_query``.

Run one from the command line::

    spark-submit -m fleetalloc.plans.jobs allocate_best_fit <data_dir> <out_dir>
    python -m fleetalloc.plans.jobs allocate_best_fit <data_dir> <out_dir>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from fleetalloc.operators import backlog as bl
from fleetalloc.operators import capacity as cap
from fleetalloc.operators import fleet_studies as fs
from fleetalloc.operators import ledger as led
from fleetalloc.operators import submissions as sub
from fleetalloc.operators.allocation import allocate, audit_messages, result_pairs
from fleetalloc.plans import queries as q
from fleetalloc.session import apply_recommended_conf, intermediate_tables, stage
from fleetalloc.sources import envelopes as env
from fleetalloc.sources.tables import read_input
from fleetalloc.streaming import jobs as st


def _write(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def _write_lines(df: DataFrame, column: str, path: str) -> str:
    """One text line per row, the value of ``column``."""
    df.select(column).write.mode("overwrite").text(path)
    return path


def run_tasks_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The backlog table, and the records without a pool kept as they came."""
    backlog, quarantine = bl.ingest_tasks(read_input(spark, data_dir, "task_records"))
    return {"tasks": _write(backlog, f"{out_dir}/tasks"),
            "quarantine": _write(quarantine, f"{out_dir}/tasks_quarantine")}


def run_servers_unnest(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The servers table (idle servers included) and the running-task ledger."""
    servers, ledger = cap.unnest_servers(read_input(spark, data_dir, "server_inventory"))
    return {"servers": _write(servers, f"{out_dir}/servers"), "assignments": _write(ledger, f"{out_dir}/assignments")}


def run_capacity_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    return {"headroom": _write(q.room(spark, data_dir), f"{out_dir}/headroom")}


def _run_allocation(spark, data_dir, out_dir, policy):
    placed = allocate(q.pending_records(spark, data_dir), q.room(spark, data_dir), policy,
                      skip_copies=True, position="position")
    path = _write(placed, f"{out_dir}/allocations_{policy}")
    placed = spark.read.parquet(path)
    out = {"allocations": path}
    if policy == "best_fit":
        audit = audit_messages(placed).select("pool_id", "seq", "position", "task_id", "message")
        out["audit"] = _write(audit, f"{out_dir}/best_fit_audit")
    else:
        pairs = result_pairs(placed).select("pool_id", "seq", "position", "task_id", "result")
        out["results"] = _write(pairs, f"{out_dir}/least_loaded_results")
    return out


def run_allocate_best_fit(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The allocations table and one audit message per decision."""
    return _run_allocation(spark, data_dir, out_dir, "best_fit")


def run_allocate_least_loaded(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The allocations table and the result pairs."""
    return _run_allocation(spark, data_dir, out_dir, "least_loaded")


def run_headroom_after(spark: SparkSession, data_dir: str, out_dir: str, policy: str) -> dict[str, str]:
    """Place the backlog, then write the updated ledger and the new headroom table."""
    inv = read_input(spark, data_dir, "server_inventory")
    servers, ledger = cap.unnest_servers(inv)
    room = q.room_table(spark, data_dir)
    placed = spark.read.parquet(_write(allocate(q.backlog(spark, data_dir), room, policy),
                                       f"{out_dir}/allocations_{policy}"))
    new_ledger = _write(led.assign_tasks(ledger, led.placed_as_decisions(placed)), f"{out_dir}/assignments")
    headroom = _write(cap.headroom_from_ledger(servers, spark.read.parquet(new_ledger)), f"{out_dir}/headroom")
    return {"allocations": f"{out_dir}/allocations_{policy}", "assignments": new_ledger, "headroom": headroom}


def run_assign_tasks(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    return {"assignments": _write(q.assign_tasks(spark, data_dir), f"{out_dir}/assignments")}


def run_inventory_update(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    return {"server_inventory": _write(q.inventory_update(spark, data_dir), f"{out_dir}/server_inventory")}


def run_task_batches_write(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """One JSON envelope per line of text."""
    return {"envelopes": _write_lines(q.task_batches_write(spark, data_dir), "json", f"{out_dir}/envelopes")}


def run_task_batches_read(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Item rows of valid envelopes, and the invalid envelopes with their batch id."""
    rows, quarantine = env.read_batches(read_input(spark, data_dir, "envelopes"))
    return {"items": _write(rows, f"{out_dir}/task_items"),
            "quarantine": _write(quarantine, f"{out_dir}/envelopes_quarantine")}


def run_envelope_priority_sort(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Sorted envelopes as text, one per line; invalid bodies quarantined."""
    envelopes = read_input(spark, data_dir, "envelopes")
    _, quarantine = env.read_batches(envelopes)
    return {"sorted": _write_lines(env.sort_envelopes(envelopes), "json", f"{out_dir}/sorted_envelopes"),
            "quarantine": _write(quarantine, f"{out_dir}/envelopes_quarantine")}


def run_submission_intake(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The parsed submissions table and the labelled listing."""
    raw = read_input(spark, data_dir, "submissions")
    return {"parsed": _write(sub.parse_submissions(raw), f"{out_dir}/submissions_parsed"),
            "listing": _write(sub.intake(raw), f"{out_dir}/submission_listing")}


def run_tasks_append(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    return {"tasks": _write(q.tasks_append(spark, data_dir), f"{out_dir}/tasks")}


def run_allocation_map_upsert(spark: SparkSession, data_dir: str, out_dir: str,
                              stored_map: str | None = None) -> dict[str, str]:
    """Merge a new best-fit run into the stored result map by ``(pool_id, task_id)``.

    ``stored_map`` is the map table to update (default: the map built from
    the decision log).  Keys the run does not touch keep their row; the new
    version is written to ``out_dir``.
    """
    old = spark.read.parquet(stored_map) if stored_map else led.allocation_map(q.decisions(spark, data_dir))
    run = led.latest_outcome(allocate(q.backlog(spark, data_dir), q.room(spark, data_dir), "best_fit"))
    return {"allocation_map": _write(led.allocation_map_upsert(old, run), f"{out_dir}/allocation_map")}


def run_incremental(spark: SparkSession, data_dir: str, out_dir: str, policy: str) -> dict[str, str]:
    """Both rounds' allocations and the ledger after each round, below ``out_dir``."""
    q.incremental(spark, data_dir, policy, work_dir=out_dir)
    return {"work": out_dir}


def run_placement_what_if(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Each plan's allocations, and the outcome per plan and pool."""
    room, changes = q.room_table(spark, data_dir), q.fleet_changes(spark, data_dir)
    placed = stage(fs.placements_by_plan(q.pending_records(spark, data_dir), room, changes), "plan-runs")
    return {"allocations": _write(placed.filter("plan_id IS NOT NULL"), f"{out_dir}/plan_allocations"),
            "outcomes": _write(fs.plan_outcomes(placed, room, changes), f"{out_dir}/placement_what_if")}


def run_overload_relief(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The moves, and the servers that are still overcommitted after them."""
    path = _write(q.overload_relief(spark, data_dir), f"{out_dir}/overload_relief")
    after = fs.room_after_moves(q.room(spark, data_dir), spark.read.parquet(path))
    return {"moves": path, "overcommitted": _write(cap.overcommitted_servers(after), f"{out_dir}/overcommitted_servers")}


def run_fleet_repack(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Every running task's new server, and the servers that this frees."""
    path = _write(q.fleet_repack(spark, data_dir), f"{out_dir}/fleet_repack")
    return {"moves": path, "freed_servers": _write(fs.freed_servers(spark.read.parquet(path)), f"{out_dir}/freed_servers")}


def run_decisions_revalidate(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The decisions as they are now, and the ledger with their accepted tasks."""
    path = _write(q.decisions_revalidate(spark, data_dir), f"{out_dir}/decisions")
    ledger = cap.unnest_servers(q.inventory(spark, data_dir))[1]
    return {"decisions": path, "assignments": _write(led.assign_tasks(ledger, spark.read.parquet(path)), f"{out_dir}/assignments")}


def run_maintenance_waves(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Each server's wave, and where the running tasks go in the meantime."""
    found = stage(fs.maintenance_waves(q.room(spark, data_dir), cap.unnest_servers(q.inventory(spark, data_dir))[1]), "waves")
    return {"waves": _write(found.filter("slot IS NULL").select("pool_id", "server_id", "wave"), f"{out_dir}/maintenance_waves"),
            "moves": _write(found.filter("slot IS NOT NULL"), f"{out_dir}/maintenance_moves")}


JOBS = {
    "decisions_revalidate": run_decisions_revalidate,
    "maintenance_waves": run_maintenance_waves,
    "placement_what_if": run_placement_what_if,
    "overload_relief": run_overload_relief,
    "fleet_repack": run_fleet_repack,
    "tasks_ingest": run_tasks_ingest,
    "servers_unnest": run_servers_unnest,
    "capacity_snapshot": run_capacity_snapshot,
    "allocate_best_fit": run_allocate_best_fit,
    "allocate_least_loaded": run_allocate_least_loaded,
    "headroom_after_best_fit": lambda s, d, o: run_headroom_after(s, d, o, "best_fit"),
    "headroom_after_least_loaded": lambda s, d, o: run_headroom_after(s, d, o, "least_loaded"),
    "assign_tasks": run_assign_tasks,
    "inventory_update": run_inventory_update,
    "task_batches_write": run_task_batches_write,
    "task_batches_read": run_task_batches_read,
    "envelope_priority_sort": run_envelope_priority_sort,
    "submission_intake": run_submission_intake,
    "tasks_append": run_tasks_append,
    "allocation_map_upsert": run_allocation_map_upsert,
    "incremental_best_fit": lambda s, d, o: run_incremental(s, d, o, "best_fit"),
    "incremental_least_loaded": lambda s, d, o: run_incremental(s, d, o, "least_loaded"),
}


def run_query(spark: SparkSession, data_dir: str, out_dir: str, job: str) -> dict[str, str]:
    """Any job of ``queries`` written as one table ``out_dir/<job>``."""
    return {job: _write(getattr(q, job)(spark, data_dir), f"{out_dir}/{job}")}


STREAMS = {
    "allocate_stream_best_fit": st.allocate_stream_best_fit,
    "allocate_stream_least_loaded": st.allocate_stream_least_loaded,
    "submission_stream_intake": st.submission_stream_intake,
    "tasks_append_stream": st.tasks_append_stream_table,
    "ledger_headroom_stream": st.ledger_headroom_stream_table,
}


def run_stream(spark: SparkSession, data_dir: str, out_dir: str, job: str) -> dict[str, str]:
    """Work off what a stream's input holds by now.

    Its tables and its checkpoint stay in ``out_dir/<job>``, so the next run
    goes on where this one stopped.
    """
    STREAMS[job](spark, data_dir, f"{out_dir}/{job}")
    return {job: f"{out_dir}/{job}"}


QUERY_JOBS = sorted(
    n for n in dir(q)
    if not n.startswith("_") and callable(getattr(q, n)) and getattr(getattr(q, n), "__module__", "") == q.__name__
    and n not in {"backlog", "inventory", "room", "decisions", "arrivals", "backlog_table", "room_table",
                  "arrivals_table", "pending_records", "headroom_after", "incremental", "fleet_changes"}
)


def main(argv: list[str]) -> None:
    names = sorted(set(JOBS) | set(QUERY_JOBS) | set(STREAMS))
    if len(argv) != 3 or argv[0] not in names:
        raise SystemExit(f"usage: jobs <{'|'.join(names)}> <data_dir> <out_dir>")
    job, data_dir, out_dir = argv
    spark = SparkSession.builder.appName(f"fleetalloc-{job}").getOrCreate()
    apply_recommended_conf(spark)
    with intermediate_tables(spark, out_dir):
        if job in JOBS:
            written = JOBS[job](spark, data_dir, out_dir)
        else:
            written = (run_stream if job in STREAMS else run_query)(spark, data_dir, out_dir, job)
    for name, path in written.items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main(sys.argv[1:])
