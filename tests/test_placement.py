"""Order-dependent placement against a direct simulation and hand-traced cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetalloc.operators.allocation import allocate, allocate_policies
from fleetalloc.plans import queries
from tests import brute

TASKS_DDL = "pool_id bigint, seq bigint, task_id string, cpu_required bigint, memory_required bigint"
ROOM_DDL = "pool_id bigint, server_seq bigint, server_id string, cpu_free bigint, memory_free bigint, cpu_used bigint"


def _as_map(df, col="server_id"):
    return {r["seq"]: r[col] for r in df.select("seq", col).collect()}


def _golden(spark):
    # Pool 0 has servers a, b, c; pool 1 one overcommitted server d; pool 2 none.
    room = spark.createDataFrame([
        (0, 1, "a", 8, 16, 0), (0, 2, "b", 4, 8, 2), (0, 3, "c", 4, 32, 0), (1, 4, "d", -1, 0, 3),
    ], ROOM_DDL)
    tasks = spark.createDataFrame([
        (0, 1, "T1", 2, 4), (0, 2, "T2", 2, 20), (0, 3, "T3", 4, 4), (0, 4, "T4", 9, 1),
        (0, 5, "T5", 2, 4), (0, 6, "T6", 4, 8), (1, 7, "T7", 0, 0), (2, 8, "T8", 1, 1),
    ], TASKS_DDL)
    return tasks, room


def test_best_fit_hand_traced(spark):
    tasks, room = _golden(spark)
    got = _as_map(allocate(tasks, room, "best_fit"))
    assert got == {1: "b", 2: "c", 3: "a", 4: None, 5: "b", 6: "a", 7: None, 8: None}


def test_least_loaded_hand_traced(spark):
    tasks, room = _golden(spark)
    got = _as_map(allocate(tasks, room, "least_loaded"))
    assert got == {1: "a", 2: "c", 3: "a", 4: None, 5: "b", 6: None, 7: None, 8: None}


def test_priorities_do_not_change_placement(spark):
    tasks, room = _golden(spark)
    with_priority = tasks.withColumn("priority", F.col("seq") * 10)
    assert _as_map(allocate(with_priority, room, "best_fit")) == _as_map(allocate(tasks, room, "best_fit"))


def test_repeated_ids_are_separate_tasks(spark):
    room = spark.createDataFrame([(0, 1, "a", 4, 4, 0)], ROOM_DDL)
    tasks = spark.createDataFrame([(0, 1, "X", 3, 1), (0, 2, "Y", 1, 1), (0, 3, "X", 1, 1)], TASKS_DDL)
    for policy in ("best_fit", "least_loaded"):
        assert _as_map(allocate(tasks, room, policy)) == {1: "a", 2: "a", 3: None}


def test_null_and_negative_demands(spark):
    room = spark.createDataFrame([(0, 1, "a", 2, 2, 0), (0, 2, "b", None, 5, 0)], ROOM_DDL)
    tasks = spark.createDataFrame([
        (0, 1, "n", None, 1), (0, 2, "neg", -3, 0), (0, 3, "big", 5, 1), (0, 4, "m", 1, None),
    ], TASKS_DDL)
    # The negative demand gives capacity back, so the next task fits.
    assert _as_map(allocate(tasks, room, "best_fit")) == {1: None, 2: "a", 3: "a", 4: None}


def test_one_pass_runs_policies_independently(spark):
    tasks, room = _golden(spark)
    both = allocate_policies(tasks, room, {"bf": "best_fit", "ll": "least_loaded"})
    assert _as_map(both, "bf") == _as_map(allocate(tasks, room, "best_fit"))
    assert _as_map(both, "ll") == _as_map(allocate(tasks, room, "least_loaded"))


def test_result_does_not_depend_on_partitioning(spark):
    tasks, room = _golden(spark)
    spread = allocate(tasks.repartition(5), room.repartition(3), "best_fit")
    assert _as_map(spread) == _as_map(allocate(tasks.coalesce(1), room.coalesce(1), "best_fit"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("policy", ["best_fit", "least_loaded"])
def test_backlog_order_matches_simulation(spark, data_root, scale, policy):
    d = f"{data_root}/{scale}"
    job = queries.allocate_best_fit if policy == "best_fit" else queries.allocate_least_loaded
    got = _as_map(job(spark, d))
    expected = brute.place(brute.backlog_rows(d), brute.room_rows(d), policy, lambda t: t["seq"])
    assert got == expected


def _priority_key(t):
    p = t["priority"]
    return (t["pool_id"], p is None, -(p or 0), -t["seq"])


_EPOCH = dt.datetime(1970, 1, 1)


def _deadline_key(t):
    d = t["deadline"]
    return (t["pool_id"], d is None, d or _EPOCH, -t["seq"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,policy,key", [
    ("priority_first_best_fit", "best_fit", _priority_key),
    ("priority_first_least_loaded", "least_loaded", _priority_key),
    ("deadline_first_best_fit", "best_fit", _deadline_key),
    ("deadline_first_least_loaded", "least_loaded", _deadline_key),
])
def test_ranked_placement_matches_simulation(spark, data_root, scale, job, policy, key):
    d = f"{data_root}/{scale}"
    got = _as_map(getattr(queries, job)(spark, d))
    expected = brute.place(brute.backlog_rows(d), brute.room_rows(d), policy, key)
    assert got == expected


@pytest.mark.parametrize("policy", ["best_fit", "least_loaded"])
def test_headroom_laws(spark, data_root, policy):
    d = f"{data_root}/sf0.01"
    job = queries.headroom_after_best_fit if policy == "best_fit" else queries.headroom_after_least_loaded
    after = {r["server_id"]: r for r in job(spark, d).collect()}
    before = {r["server_id"]: r for r in queries.capacity_snapshot(spark, d).collect()}
    alloc = (queries.allocate_best_fit if policy == "best_fit" else queries.allocate_least_loaded)(spark, d)
    rows = alloc.collect()
    receivers = {r["server_id"] for r in rows if r["server_id"] is not None}
    assert set(after) == set(before)
    for sid, r in after.items():
        if sid in receivers:
            assert r["cpu_free"] >= 0 and r["memory_free"] >= 0
        else:
            assert r.asDict() == before[sid].asDict()
    negative_pools = {r["pool_id"] for r in rows if (r["cpu_required"] or 0) < 0 or (r["memory_required"] or 0) < 0}
    final = {}
    for r in after.values():
        if r["cpu_free"] is not None and r["memory_free"] is not None:
            final.setdefault(r["pool_id"], []).append(r)
    for r in rows:
        if r["server_id"] is None and r["pool_id"] not in negative_pools \
                and r["cpu_required"] is not None and r["memory_required"] is not None:
            for s in final.get(r["pool_id"], []):
                assert not (s["cpu_free"] >= r["cpu_required"] and s["memory_free"] >= r["memory_required"])


@pytest.mark.parametrize("policy", ["best_fit", "least_loaded"])
def test_incremental_equals_one_run(spark, data_root, policy):
    d = f"{data_root}/sf0.01"
    appended = queries.tasks_append(spark, d)
    one = allocate(appended, queries.room(spark, d), policy)
    rounds = queries.incremental(spark, d, policy)
    # After appending, seq is unique within a pool only.
    key = lambda df: {(r["pool_id"], r["seq"]): r["server_id"] for r in df.collect()}
    assert key(rounds) == key(one)


def test_policy_comparison_counts(spark, data_root):
    d = f"{data_root}/sf0.01"
    cmp = {r["pool_id"]: r for r in queries.policy_comparison(spark, d).collect()}
    bf = queries.allocate_best_fit(spark, d).collect()
    ll = {r["seq"]: r["server_id"] for r in queries.allocate_least_loaded(spark, d).collect()}
    for pool in {r["pool_id"] for r in bf}:
        mine = [r for r in bf if r["pool_id"] == pool]
        assert cmp[pool]["n_tasks"] == len(mine)
        assert cmp[pool]["placed_best_fit"] == sum(r["server_id"] is not None for r in mine)
        assert cmp[pool]["placed_least_loaded"] == sum(ll[r["seq"]] is not None for r in mine)
        assert cmp[pool]["n_differ"] == sum(ll[r["seq"]] != r["server_id"] for r in mine)


def test_capacity_shortfall_matches_simulation(spark, data_root):
    d = f"{data_root}/odd"
    tasks, servers = brute.backlog_rows(d), brute.room_rows(d)
    chosen = brute.place(tasks, servers, "best_fit", lambda t: t["seq"])
    free = {}
    for s in servers:
        if s["cpu_free"] is None or s["memory_free"] is None:
            continue
        placed = [t for t in tasks if chosen[t["seq"]] == s["server_id"]]
        cpu = s["cpu_free"] - sum(t["cpu_required"] for t in placed)
        mem = s["memory_free"] - sum(t["memory_required"] for t in placed)
        c, m = free.get(s["pool_id"], (0, 0))
        free[s["pool_id"]] = (c + max(cpu, 0), m + max(mem, 0))
    expected = {}
    for t in tasks:
        e = expected.setdefault(t["pool_id"], [0, 0, 0, 0])
        if chosen[t["seq"]] is None:
            e[1] += 1
            e[2] += t["cpu_required"] or 0
            e[3] += t["memory_required"] or 0
        else:
            e[0] += 1
    got = {r["pool_id"]: r for r in queries.capacity_shortfall(spark, d).collect()}
    assert set(got) == set(expected)
    for pool, (n_placed, n_rej, cpu_rej, mem_rej) in expected.items():
        r = got[pool]
        c, m = free.get(pool, (0, 0))
        assert (r["n_placed"], r["n_rejected"], r["cpu_rejected"], r["memory_rejected"]) == (
            n_placed, n_rej, cpu_rej, mem_rej)
        assert (r["cpu_free_after"], r["memory_free_after"]) == (c, m)
        assert r["cpu_short"] == max(cpu_rej - c, 0) and r["memory_short"] == max(mem_rej - m, 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_positions_from_the_placement_pass_equal_the_rankings(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    pos = lambda df: {(r["pool_id"], r["seq"]): r["position"] for r in df.select("pool_id", "seq", "position").collect()}
    assert pos(queries.priority_first_best_fit(spark, d)) == pos(queries.sort_by_priority(spark, d))
    assert pos(queries.deadline_first_least_loaded(spark, d)) == pos(queries.sort_by_deadline(spark, d))
    assert pos(queries.best_fit_audit(spark, d)) == pos(queries.task_listing(spark, d))
    assert pos(queries.least_loaded_results(spark, d)) == pos(queries.task_listing(spark, d))
