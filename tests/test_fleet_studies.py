"""Fleet studies against direct, single-threaded simulations that test every server for every task."""

import random
from collections import defaultdict

import pytest

from fleetalloc import schemas
from fleetalloc.operators import fleet_studies
from fleetalloc.plans import jobs, queries
from tests import brute


def _same(df, simulated):
    """The job gives the rows of its simulation."""
    assert sorted(map(tuple, df.collect()), key=repr) == sorted((tuple(row[c] for c in df.columns) for row in simulated), key=repr)


@pytest.fixture(scope="module", params=["odd", "made up"])
def folder(request, data_root, spark, tmp_path_factory):
    """The odd rows of the test tables, and small crowded pools with negative, zero and unknown numbers, made up here."""
    if request.param == "odd":
        return f"{data_root}/odd"
    draw, out = random.Random(11), str(tmp_path_factory.mktemp("made"))
    some = lambda low, high: None if draw.random() < 0.03 else draw.randint(low, high)
    servers, tasks, changes = [], [], []  # places in the inventory and in the backlog are unique
    for pool in range(12):
        for k in range(draw.choice([0, 1, 3, 8, 45])):
            running = [(f"r{i}", some(-2, 9), some(-2, 9)) for i in range(draw.randint(0, 6))]
            servers.append((len(servers), pool, f"s{pool}-{k}", some(0, 25), some(0, 25), running or None))
        for _ in range(draw.choice([0, 5, 80])):
            tasks.append((pool, len(tasks), f"t{draw.randint(0, 50)}", some(-2, 12), some(-2, 12), 1, None, None, None))
        for plan in range(draw.choice([0, 2, 5])):
            for _ in range(4):
                action = draw.choice(["add", "drain", "drain", None, "other"])
                changes.append((plan, len(changes), pool, action, f"s{pool}-{draw.randint(0, 9)}", *((some(0, 30), some(0, 30)) if action == "add" else (None, None))))
    log = [(t[0], t[1], t[2], t[3], t[4], draw.choice([None, f"s{t[0]}-{draw.randint(0, 9)}", "s1-0"])) for t in tasks]
    spark.createDataFrame(log, schemas.DECISIONS).write.parquet(f"{out}/decisions.parquet")
    for name, rows in ("server_inventory", servers), ("task_records", tasks), ("fleet_changes", changes):
        spark.createDataFrame(rows + rows[:5], schemas.BY_TABLE[name]).write.parquet(f"{out}/{name}.parquet")
    return out


def test_what_if_every_plan_is_placed_alone(spark, folder, monkeypatch):
    monkeypatch.setattr(fleet_studies, "VERSIONS", 3)
    _same(queries.placement_what_if(spark, folder), brute.what_if(folder))


def test_lost_servers(spark, folder, monkeypatch):
    monkeypatch.setattr(fleet_studies, "LOSSES", 7)
    _same(queries.server_loss_impact(spark, folder), brute.losses(folder))


def test_relief_moves_and_what_stays_overcommitted(spark, folder, tmp_path):
    moves, left = brute.relief(folder)
    _same(queries.overload_relief(spark, folder), moves)
    paths = jobs.run_overload_relief(spark, folder, str(tmp_path / "out"))
    assert sorted(r.server_id for r in spark.read.parquet(paths["overcommitted"]).collect()) == sorted(left)


def test_rejections_tell_fragmentation_from_shortage(spark, folder):
    _same(queries.placement_fragmentation(spark, folder), brute.fragmentation(folder))


def test_repacked_fleet_and_freed_servers(spark, folder, tmp_path):
    moves = brute.repack(folder)
    _same(queries.fleet_repack(spark, folder), moves)
    homes = defaultdict(list)
    for m in moves:
        homes[m["server_id"]].append(m["new_server_id"])
    used = {m["new_server_id"] for m in moves}
    paths = jobs.run_fleet_repack(spark, folder, str(tmp_path / "out"))
    assert {r.server_id for r in spark.read.parquet(paths["freed_servers"]).collect()} == {h for h, to in homes.items() if None not in to and h not in used}


def test_utilisation(spark, folder):
    now = {s["server_id"]: s for s in brute.room_rows(folder)}
    expected = {server: [] for server in now}
    for policy in None, "best_fit", "least_loaded":
        used = {server: [s["cpu_used"], s["memory_used"]] for server, s in now.items()}
        tasks = brute.backlog_rows(folder)
        placed = brute.place(tasks, list(now.values()), policy, lambda t: t["seq"]) if policy else {}
        for t in tasks:
            if placed.get(t["seq"]):
                used[placed[t["seq"]]][0] += t["cpu_required"]
                used[placed[t["seq"]]][1] += t["memory_required"]
        for server, s in now.items():
            free = s["cpu_free"], s["memory_free"]
            capacity = [None if f is None else f + u for f, u in zip(free, (s["cpu_used"], s["memory_used"]))]
            expected[server] += [u / c if c else None for u, c in zip(used[server], capacity)]
    assert {r.server_id: list(r[2:]) for r in queries.server_utilisation(spark, folder).collect()} == expected


def test_skew_report(spark, folder):
    tasks, servers = defaultdict(int), defaultdict(int)
    for t in brute.backlog_rows(folder):
        tasks[t["pool_id"]] += 1
    for s in brute.room_rows(folder):
        servers[s["pool_id"]] += 1
    tests = sum(n * servers[p] for p, n in tasks.items())
    got = {r.pool_id: tuple(r[1:]) for r in queries.pool_skew_report(spark, folder).collect()}
    assert got == {p: (n, n / sum(tasks.values()), servers[p], n * servers[p], n * servers[p] / tests) for p, n in tasks.items()}


def test_what_if_writes_each_plans_allocations(spark, folder, tmp_path):
    paths = jobs.run_placement_what_if(spark, folder, str(tmp_path / "out"))
    placed = spark.read.parquet(paths["allocations"]).groupBy("plan_id", "pool_id").count().collect()
    outcomes = {(r.plan_id, r.pool_id): r.n_tasks for r in spark.read.parquet(paths["outcomes"]).collect()}
    assert {(r.plan_id, r.pool_id): r["count"] for r in placed} == {k: n for k, n in outcomes.items() if n}


def test_growth_adds_servers_only_where_they_help(spark, folder):
    for size in (10, 7), (64_000, 262_144):
        _same(queries.fleet_growth_plan(spark, folder, *size), brute.growth(folder, *size))


def test_decisions_are_brought_up_to_date(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(fleet_studies, "DECISIONS", 50)
    expected = brute.revalidated(folder)
    _same(queries.decisions_revalidate(spark, folder), expected)
    ledger = spark.read.parquet(jobs.run_decisions_revalidate(spark, folder, str(tmp_path / "out"))["assignments"])
    assert ledger.count() == len(brute.running_rows(folder)) + sum(d["server_id"] is not None for d in expected)


def test_maintenance_waves(spark, folder, tmp_path):
    servers, moves = brute.waves(folder)
    _same(queries.maintenance_waves(spark, folder), servers)
    written = spark.read.parquet(jobs.run_maintenance_waves(spark, folder, str(tmp_path / "out"))["moves"])
    assert sorted(tuple(r)[1:] for r in written.collect()) == sorted(moves)


def test_no_single_move_levels_the_load_further(spark, folder):
    tasks = {(t["server_id"], t["slot"]): t for t in brute.running_rows(folder)}
    fleet = {s["server_id"]: s for s in brute.room_rows(folder)}
    highest, moved = defaultdict(int), []
    for s in fleet.values():
        highest[s["pool_id"]] = max(highest[s["pool_id"]], s["cpu_used"])
    got = queries.load_levelling(spark, folder).collect()
    assert {(r.server_id, r.slot) for r in got} == set(tasks) and len(got) == len(tasks)
    for r in got:
        if r.new_server_id != r.server_id:
            task = tasks[r.server_id, r.slot]
            brute.put(task, fleet[r.new_server_id])
            brute.put(task, fleet[r.server_id], -1)
            moved.append(r)
    assert moved
    assert all(fleet[r.new_server_id][f] >= 0 for r in moved for f in brute.FREE)
    assert all(s["cpu_used"] <= highest[s["pool_id"]] for s in fleet.values())
    for r in got:
        task, home = tasks[r.server_id, r.slot], fleet[r.new_server_id]
        if (task["cpu_required"] or 0) > 0 and (task["memory_required"] or 0) >= 0:
            assert not any(brute.fits(task, s) and s["cpu_used"] + task["cpu_required"] < home["cpu_used"]
                           for s in fleet.values() if s is not home and s["pool_id"] == home["pool_id"])
