"""What jobs report of a placement run, against the direct simulation of the run."""

import pytest

from fleetalloc.plans import queries
from tests import brute


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def run(request, data_root):
    folder = f"{data_root}/{request.param}"
    tasks, servers = brute.backlog_rows(folder), brute.room_rows(folder)
    return folder, tasks, {p: brute.place(tasks, servers, p, lambda t: t["seq"]) for p in ("best_fit", "least_loaded")}


def _positions(tasks):
    seen, out = {}, {}
    for t in tasks:
        out[t["seq"]] = seen[t["pool_id"]] = seen.get(t["pool_id"], 0) + 1
    return out


def test_texts_of_each_decision(spark, run):
    folder, tasks, placed = run
    position = _positions(tasks)
    audit, pairs = {}, {}
    for t in tasks:
        server, head = placed["best_fit"][t["seq"]], (t["pool_id"], t["seq"], position[t["seq"]], t["task_id"])
        audit[t["seq"]] = (*head, f"Task {t['task_id']} -> " + (f"Server {server}" if server else "No server available"))
        pairs[t["seq"]] = (*head, placed["least_loaded"][t["seq"]] or "No Server Available")
    assert {r.seq: tuple(r) for r in queries.best_fit_audit(spark, folder).collect()} == audit
    assert {r.seq: tuple(r) for r in queries.least_loaded_results(spark, folder).collect()} == pairs


def test_leftover_backlog_is_ranked_by_priority(spark, run):
    folder, tasks, placed = run
    left = sorted((t for t in tasks if not placed["best_fit"][t["seq"]]), key=lambda t: (t["priority"] is None, -(t["priority"] or 0), -t["seq"]))
    got = {r.seq: (r.pool_id, r.position, r.task_id, r.cpu_required, r.memory_required, r.priority) for r in queries.leftover_backlog(spark, folder).collect()}
    position = _positions(left)
    assert got == {t["seq"]: (t["pool_id"], position[t["seq"]], t["task_id"], t["cpu_required"], t["memory_required"], t["priority"]) for t in left}


def test_result_map_and_its_merge_into_the_logged_one(spark, run):
    folder, tasks, placed = run
    new = {(t["pool_id"], t["task_id"]): placed["best_fit"][t["seq"]] for t in tasks}
    assert {(r.pool_id, r.task_id): r.server_id for r in queries.best_fit_allocation_map(spark, folder).collect()} == new
    log = {}
    for r in sorted(brute.load(folder, "decisions").to_dict("records"), key=lambda r: r["seq"]):
        log[r["pool_id"], r["task_id"]] = brute._py(r["server_id"])
    expected = {k: (s, "log") for k, s in log.items()} | {k: (s, "run") for k, s in new.items()}
    assert {(r.pool_id, r.task_id): (r.server_id, r.source) for r in queries.allocation_map_upsert(spark, folder).collect()} == expected
