"""What would happen to a fleet: changed servers, lost servers, moved tasks.

Each study walks a pool in order (``pool_pass``) on a copy of its free capacity
(``placement.Fleet``).  Nothing here changes the ledger; the results say what to
do, or what to expect.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetalloc.operators import placement, pool_pass
from fleetalloc.operators.allocation import allocate_policies
from fleetalloc.operators.capacity import added_load, with_load
from fleetalloc.operators.placement import Fleet
from fleetalloc.operators.pool_pass import by_pool, demands, without_copies
from fleetalloc.session import stage

# The code that runs in tasks ships with them, so executors need not have this package.
for module in (sys.modules[__name__], placement, pool_pass):
    cloudpickle.register_pickle_by_value(module)

SERVER_ORDER = ["server_seq", "server_id"]
# Versions of a fleet that go through a pool's backlog together; more are dealt to further tasks.
VERSIONS = 32
# Servers of a pool whose loss one task studies; each such task holds the whole pool's free capacity.
LOSSES = 10_000
# Logged placements that one task tests, about.
DECISIONS = 100_000
ROWS = 10_000


def _usable(servers: pa.Table) -> list[dict]:
    """Servers that can take tasks at all: both free capacities are known."""
    rows = servers.select(["server_id", "cpu_free", "memory_free", "cpu_used"]).to_pylist()
    return [r for r in rows if r["cpu_free"] is not None and r["memory_free"] is not None]


def _fleet(policy: str, rows: list[dict], kind: type[Fleet] = Fleet) -> Fleet:
    return kind(policy, *([r[c] for r in rows] for c in ("server_id", "cpu_free", "memory_free", "cpu_used")))


def _rows(stream: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for rows in stream:
        yield from zip(*(rows.column(c).to_pylist() for c in columns), strict=True)


def _batches(rows: Iterable[tuple], columns: str) -> Iterator[dict]:
    """Rows as columns, ``ROWS`` at a time."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield dict(zip(columns.split(), zip(*held, strict=True), strict=True))
            held = []
    if held:
        yield dict(zip(columns.split(), zip(*held, strict=True), strict=True))


# ---------------------------------------------------------------- fleets with servers added or drained

def unique_changes(changes: DataFrame) -> DataFrame:
    """Planned changes, one row per ``change_seq``."""
    return changes.dropDuplicates(["change_seq"])


def placements_by_plan(records: DataFrame, room: DataFrame, changes: DataFrame) -> DataFrame:
    """Best-fit placement of each planned fleet's backlog: a row per plan, pool and task.

    ``plan_id`` is null in the rows of the fleet as it is.  ``records`` may hold
    copies of a record (same ``seq``).  Only pools with planned changes take
    part.  A pool's backlog passes through a task once for every ``VERSIONS``
    versions of its fleet, which are held side by side.
    """
    pools = changes.select("pool_id").distinct()
    versions = changes.select("pool_id", "plan_id").distinct().unionByName(pools.withColumn("plan_id", F.lit(None).cast("bigint")))
    dealt = versions.withColumn("part", F.floor((F.row_number().over(Window.partitionBy("pool_id").orderBy("plan_id")) - 1) / VERSIONS))
    parts = dealt.select("pool_id", "part").distinct()
    planned = dealt.join(
        changes.select(F.col("pool_id").alias("in_pool"), F.col("plan_id").alias("of_plan"), "change_seq", "action", "server_id", "cpu_capacity", "memory_capacity"),
        (F.col("pool_id") == F.col("in_pool")) & (F.col("plan_id") == F.col("of_plan")), "left").drop("in_pool", "of_plan")
    present = room.join(parts, "pool_id").select("pool_id", "part", "server_seq", "server_id", "cpu_free", "memory_free", "cpu_used")
    servers = present.withColumn("planned", F.lit(False)).unionByName(planned.withColumn("planned", F.lit(True)), allowMissingColumns=True)
    tasks = records.select("pool_id", "seq", "task_id", "cpu_required", "memory_required").join(parts, "pool_id")

    def study(servers: pa.Table, stream: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        is_plan = servers.column("planned").to_numpy()
        now, fleets = _usable(servers.filter(pa.array(~is_plan))), {}
        changes = servers.filter(pa.array(is_plan)).to_pylist()
        for plan, steps in groupby(changes, key=itemgetter("plan_id")):
            steps = list(steps)
            drained = {s["server_id"] for s in steps if s["action"] == "drain"}
            added = [{"server_id": s["server_id"], "cpu_free": s["cpu_capacity"], "memory_free": s["memory_capacity"], "cpu_used": 0}
                     for s in steps if s["action"] == "add" and s["cpu_capacity"] is not None and s["memory_capacity"] is not None]
            fleets[plan] = _fleet("best_fit", [r for r in now if r["server_id"] not in drained] + added)
        for rows in without_copies(stream, "seq"):
            for plan, fleet in fleets.items():
                picks = fleet.place_run(*demands(rows))
                yield {c: rows.column(c) for c in ("pool_id", "seq", "task_id", "cpu_required", "memory_required")} | {
                    "plan_id": [plan] * len(picks), "server_id": [fleet.ids[j] if j >= 0 else None for j in picks]}

    return by_pool(
        servers, tasks, study, "plan_id bigint, pool_id bigint, seq bigint, task_id string, cpu_required bigint, memory_required bigint, server_id string",
        ["planned", "server_seq", "plan_id", "change_seq"], ["seq"], keys=("pool_id", "part"))


def plan_outcomes(placed: DataFrame, room: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per plan and pool: its servers and placed tasks with and without the plan, and the demand that stays rejected.

    ``placed`` is the result of ``placements_by_plan``.
    """
    zero = F.lit(0).cast("bigint")
    rejected = F.col("server_id").isNull()
    found = placed.groupBy("pool_id", "plan_id").agg(
        F.count(F.lit(1)).alias("n_tasks"), F.count("server_id").alias("n_placed"),
        F.sum(F.when(rejected, F.col("cpu_required"))).alias("cpu_rejected"), F.sum(F.when(rejected, F.col("memory_required"))).alias("memory_rejected"))
    now = found.filter("plan_id IS NULL").select("pool_id", F.col("n_placed").alias("n_placed_now"))
    present = room.select("pool_id", "server_id", F.lit(1).alias("present"))
    drained = changes.filter("action = 'drain'").select("plan_id", "pool_id", "server_id").distinct().join(present, ["pool_id", "server_id"])
    drains = drained.groupBy("plan_id", "pool_id").agg(F.count(F.lit(1)).alias("n_drained"))
    plans = changes.groupBy("plan_id", "pool_id").agg(F.count(F.when(F.col("action") == "add", 1)).alias("n_added"))
    fleet = room.groupBy("pool_id").agg(F.count(F.lit(1)).alias("n_servers_now"))
    joined = (plans.join(drains, ["plan_id", "pool_id"], "left").join(fleet, "pool_id", "left").join(now, "pool_id", "left")
              .join(found.filter("plan_id IS NOT NULL"), ["plan_id", "pool_id"], "left").na.fill(0))
    return joined.withColumn("n_servers", F.col("n_servers_now") + F.col("n_added") - F.coalesce("n_drained", zero)).select(
        "plan_id", "pool_id", "n_tasks", "n_servers_now", "n_servers", "n_placed_now", "n_placed", "cpu_rejected", "memory_rejected")


# ---------------------------------------------------------------- lost servers

def server_losses(room: DataFrame, running: DataFrame) -> DataFrame:
    """For each server, how many of its running tasks no other server of its pool could take, and their demand.

    Each loss starts from the present free capacity: a server's tasks are placed
    by best fit in the order of their slots, and taken back before the next
    server.  The servers of a pool are dealt to several tasks.
    """
    parts = room.groupBy("pool_id").agg(F.ceil(F.count(F.lit(1)) / LOSSES).cast("int").alias("parts"))
    servers = (room.select("pool_id", "server_seq", "server_id", "cpu_free", "memory_free", "cpu_used").join(parts, "pool_id")
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"))
    tasks = (running.select("pool_id", "server_id", "slot", "cpu_required", "memory_required").join(parts, "pool_id")
             .withColumn("part", F.pmod(F.xxhash64("server_id"), F.col("parts")).cast("int")).drop("parts"))

    def losses(servers: pa.Table, stream: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fleet = _fleet("best_fit", _usable(servers))
        place = {server: j for j, server in enumerate(fleet.ids)}
        for (pool, server), own in groupby(_rows(stream, "pool_id", "server_id", "cpu_required", "memory_required"), key=itemgetter(0, 1)):
            lost, n, stranded, moved = place.get(server), 0, [0, 0, 0], []
            free = None if lost is None else fleet.hide(lost)
            for _, _, cpu, memory in own:
                n += 1
                to = -1 if cpu is None or memory is None else fleet.place(cpu, memory)
                if to >= 0:
                    moved.append((to, cpu, memory))
                else:
                    stranded = [stranded[0] + 1, stranded[1] + (cpu or 0), stranded[2] + (memory or 0)]
            for to, cpu, memory in reversed(moved):
                fleet.take(to, -cpu, -memory)
            if lost is not None:
                fleet.show(lost, free)
            yield pool, server, n, *stranded

    columns = "pool_id server_id n_tasks n_stranded cpu_stranded memory_stranded"
    busy = by_pool(servers, tasks, lambda servers, stream: _batches(losses(servers, stream), columns),
                   "pool_id bigint, server_id string, n_tasks bigint, n_stranded bigint, cpu_stranded bigint, memory_stranded bigint",
                   SERVER_ORDER, ["server_id", "slot"], keys=("pool_id", "part"))
    zero = F.lit(0).cast("bigint")
    idle = room.filter("n_tasks = 0").select("pool_id", "server_id", *[zero.alias(c) for c in columns.split()[2:]])
    return busy.unionByName(idle)


# ---------------------------------------------------------------- moved tasks

ADDED = "added_tasks", "added_cpu", "added_memory"
MOVES = "pool_id bigint, server_id string, slot bigint, task_id string, cpu_required bigint, memory_required bigint, new_server_id string"
MOVE_COLUMNS = "pool_id server_id slot task_id cpu_required memory_required new_server_id"


def relieve(room: DataFrame, running: DataFrame) -> DataFrame:
    """Tasks to move off overcommitted servers, and where to: the least loaded server of the pool that has room.

    The overcommitted servers of a pool are relieved in inventory order.  Their
    tasks are tried once, the highest slot first, until the server is no longer
    overcommitted.  A task only moves if it asks for something that its server
    lacks.
    """
    full = room.filter("cpu_free < 0 OR memory_free < 0").select("pool_id", "server_id", "server_seq")
    tasks = running.join(full, ["pool_id", "server_id"])

    def moves(servers: pa.Table, stream: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fleet = _fleet("least_loaded", _usable(servers))
        place = {server: j for j, server in enumerate(fleet.ids)}
        # Servers with one unknown capacity take nothing, but can lack the other resource.
        partly = {r["server_id"]: [r["cpu_free"], r["memory_free"]] for r in servers.to_pylist() if (r["cpu_free"] is None) != (r["memory_free"] is None)}
        for task in _rows(stream, *MOVE_COLUMNS.split()[:-1]):
            _, server, _, _, cpu, memory = task
            home = place.get(server)
            free = partly[server] if home is None else [fleet.cpu_free[home], fleet.mem_free[home]]
            lacks = [f is not None and f < 0 for f in free]
            if cpu is None or memory is None or not (lacks[0] and cpu > 0 or lacks[1] and memory > 0):
                continue
            hidden = None if home is None else fleet.hide(home)
            to = fleet.choose(cpu, memory)
            if home is not None:
                fleet.show(home, hidden)
            if to < 0:
                continue
            fleet.take(to, cpu, memory)
            if home is None:
                partly[server] = [f if f is None else f + back for f, back in zip(free, (cpu, memory), strict=True)]
            else:
                fleet.take(home, -cpu, -memory)
            yield *task, fleet.ids[to]

    servers = room.select("pool_id", "server_seq", "server_id", "cpu_free", "memory_free", "cpu_used")
    return by_pool(servers, tasks, lambda servers, stream: _batches(moves(servers, stream), MOVE_COLUMNS), MOVES,
                   SERVER_ORDER, [*SERVER_ORDER, -F.col("slot")])


def room_after_moves(room: DataFrame, moves: DataFrame) -> DataFrame:
    """The headroom once tasks have moved."""
    gone = added_load(moves).select("pool_id", "server_id", *[(-F.col(c)).alias(c) for c in ADDED])
    come = added_load(moves.drop("server_id").withColumnRenamed("new_server_id", "server_id"))
    changed = gone.unionByName(come).groupBy("pool_id", "server_id").agg(*[F.sum(c).alias(c) for c in ADDED])
    return with_load(room, changed)


def repack(servers: DataFrame, running: DataFrame) -> DataFrame:
    """Where each running task would go if every pool's tasks were placed anew on its emptied servers, by best fit.

    Tasks are taken in the order of the inventory and of their slots.
    """
    order = servers.select("pool_id", "server_id", F.col("server_seq").alias("home_seq"))
    tasks = running.join(order, ["pool_id", "server_id"]).withColumnRenamed("server_id", "home").withColumn("seq", F.col("slot"))
    empty = servers.select("pool_id", "server_seq", "server_id", F.col("cpu_capacity").alias("cpu_free"),
                           F.col("memory_capacity").alias("memory_free"), F.lit(0).cast("bigint").alias("cpu_used"))
    placed = allocate_policies(tasks, empty, {"new_server_id": "best_fit"}, keep=["home", "slot"],
                               sort=[("home_seq", "asc_nulls_first"), ("home", "asc_nulls_first"), ("slot", "asc_nulls_first")])
    return placed.select("pool_id", F.col("home").alias("server_id"), "slot", "task_id", "cpu_required", "memory_required", "new_server_id")


def freed_servers(moves: DataFrame) -> DataFrame:
    """Servers that run tasks now, get none by ``moves`` (of all running tasks), and whose own tasks all found a server."""
    left = moves.groupBy("pool_id", "server_id").agg(F.count(F.lit(1)).alias("n_tasks"), F.count("new_server_id").alias("n_placed"))
    used = moves.select("pool_id", F.col("new_server_id").alias("server_id")).distinct()
    return left.filter("n_tasks = n_placed").join(used, ["pool_id", "server_id"], "left_anti").select("pool_id", "server_id", "n_tasks")


# ---------------------------------------------------------------- why tasks are rejected

class OpenFleet(Fleet):
    """A fleet that keeps the free capacity summed over its open servers: those with nothing overcommitted."""

    __slots__ = ("sums", "log")

    def __init__(self, *columns):
        super().__init__(*columns)
        self.sums, self.log = np.zeros(3, dtype=np.int64), []
        for j in range(len(self.ids)):
            self.sums += self._open(j)

    def _open(self, j: int) -> np.ndarray:
        """Number of servers, CPU and memory that server ``j`` adds to the sums."""
        cpu, memory = self.cpu_free[j], self.mem_free[j]
        return np.array([1, cpu, memory] if cpu >= 0 and memory >= 0 else [0, 0, 0], dtype=np.int64)

    def take(self, j: int, cpu: int, mem: int) -> None:
        before = self._open(j)
        super().take(j, cpu, mem)
        self.sums = self.sums + self._open(j) - before
        self.log.append(self.sums)


def rejections(records: DataFrame, room: DataFrame) -> DataFrame:
    """The tasks that a best-fit run rejects, with the free capacity of their pool at that moment.

    ``fragmented`` tells whether the pool's open servers had the room together,
    though none of them alone; null for a task with an unknown demand.
    ``records`` may hold copies of a record (same ``seq``).
    """
    copied = ["pool_id", "seq", "task_id", "cpu_required", "memory_required"]

    def study(servers: pa.Table, stream: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fleet = _fleet("best_fit", _usable(servers), OpenFleet)
        for rows in without_copies(stream, "seq"):
            cpu, memory, known = demands(rows)
            states, fleet.log = [fleet.sums], []
            placed = np.array(fleet.place_run(cpu, memory, known)) >= 0
            states = np.array(states + fleet.log)
            out = np.flatnonzero(~placed)
            # A rejected task sees the sums after all placements before it.
            n_open, cpu_free, memory_free = states[np.cumsum(placed)[out]].T
            fits = (n_open > 0) & (cpu_free >= cpu[out]) & (memory_free >= memory[out])
            yield {c: rows.column(c).take(pa.array(out)) for c in copied} | {
                "pool_cpu_free": cpu_free, "pool_memory_free": memory_free, "fragmented": pa.array(fits, mask=~known[out])}

    servers = room.select("pool_id", "server_seq", "server_id", "cpu_free", "memory_free", "cpu_used")
    return by_pool(servers, records.select(*copied), study, "pool_id bigint, seq bigint, task_id string, cpu_required bigint, memory_required bigint, "
                   "pool_cpu_free bigint, pool_memory_free bigint, fragmented boolean", SERVER_ORDER, ["seq"])


# ---------------------------------------------------------------- growth

def growth(records: DataFrame, room: DataFrame, cpu_capacity: int, memory_capacity: int) -> DataFrame:
    """Per pool of the backlog, how many further servers of one size give every task a place that such a server can hold.

    The backlog is placed by best fit.  A task that no server takes gets a new
    one if it fits there; later tasks can use it too.  ``records`` may hold
    copies of a record (same ``seq``).
    """
    def study(servers: pa.Table, stream: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fleet, pool, n, rejected = _fleet("best_fit", _usable(servers)), None, 0, 0
        now = len(fleet.ids)
        for rows in without_copies(stream, "seq"):
            pool = rows.column("pool_id")[0].as_py()
            n += rows.num_rows
            for cpu, memory, known in zip(*(c.tolist() for c in demands(rows)), strict=True):
                if known and fleet.place(cpu, memory) >= 0:
                    continue
                if known and cpu <= cpu_capacity and memory <= memory_capacity:
                    fleet.take(fleet.add(None, cpu_capacity, memory_capacity), cpu, memory)
                else:
                    rejected += 1
        if n:
            yield {"pool_id": [pool], "n_tasks": [n], "n_servers_now": [len(servers)], "n_added": [len(fleet.ids) - now], "n_rejected": [rejected]}

    servers = room.select("pool_id", "server_seq", "server_id", "cpu_free", "memory_free", "cpu_used")
    return by_pool(servers, records.select("pool_id", "seq", "cpu_required", "memory_required"), study,
                   "pool_id bigint, n_tasks bigint, n_servers_now bigint, n_added bigint, n_rejected bigint", SERVER_ORDER, ["seq"])


# ---------------------------------------------------------------- an earlier run's decisions

def revalidate(decisions: DataFrame, room: DataFrame) -> DataFrame:
    """Decisions brought up to date: ``logged_server_id`` as it was, ``server_id`` as it is now.

    A placement stays if the task still fits its server after the earlier
    placements on it; servers are tested side by side.  All other tasks,
    rejected ones included, are then placed by best fit on what is left.
    """
    columns = ["pool_id", "seq", "task_id", "cpu_required", "memory_required"]

    def study(servers: pa.Table, stream: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        free = {r["server_id"]: [r["cpu_free"], r["memory_free"]] for r in _usable(servers)}
        for rows in stream:
            stays = []
            for server, cpu, memory, known in zip(rows.column("server_id").to_pylist(), *(c.tolist() for c in demands(rows)), strict=True):
                left = free.get(server)
                stays.append(bool(known and left and left[0] >= cpu and left[1] >= memory))
                if stays[-1]:
                    free[server] = [left[0] - cpu, left[1] - memory]
            yield {c: rows.column(c) for c in (*columns, "server_id")} | {"stays": stays}

    logged = decisions.select(*columns, "server_id")
    placed = logged.filter("server_id IS NOT NULL")
    # Servers don't depend on each other here, so those of a pool with many decisions are dealt to several tasks.
    parts = placed.groupBy("pool_id").agg(F.ceil(F.count(F.lit(1)) / DECISIONS).alias("parts"))
    servers, placed = (
        rows.join(parts, "pool_id").withColumn("part", F.pmod(F.xxhash64("server_id"), F.col("parts"))).drop("parts")
        for rows in (room.select("pool_id", "server_seq", "server_id", "cpu_free", "memory_free", "cpu_used"), placed))
    tested = stage(by_pool(servers, placed, study, "pool_id bigint, seq bigint, task_id string, cpu_required bigint, "
                           "memory_required bigint, server_id string, stays boolean", SERVER_ORDER, ["seq"], keys=("pool_id", "part")), "tested-decisions")
    kept = tested.filter("stays").select(*columns, F.col("server_id").alias("logged_server_id"), "server_id")
    others = tested.filter("NOT stays").drop("stays").unionByName(logged.filter("server_id IS NULL")).withColumnRenamed("server_id", "logged_server_id")
    return kept.unionByName(allocate_policies(others, with_load(room, added_load(kept)), {"server_id": "best_fit"}, keep=["logged_server_id"]))


# ---------------------------------------------------------------- studies that go over a pool's running tasks more than once
# They hold the running tasks of one pool in memory, which its servers' capacity bounds.

def maintenance_waves(room: DataFrame, running: DataFrame) -> DataFrame:
    """Waves in which a pool's servers can be down together, while the others carry their running tasks.

    A row with a ``slot`` is a running task that moves to ``temporary_server_id``
    during its server's wave; one without is a server, whose ``wave`` is null if
    it fits into none.  A wave takes servers in inventory order: those that host
    no moved task and whose own tasks all find a place by best fit.  Moved tasks
    return home after it.
    """
    def waves(servers: pa.Table, stream: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fleet, tasks = _fleet("best_fit", _usable(servers)), {}
        place = {server: j for j, server in enumerate(fleet.ids)}
        for server, *task in _rows(stream, "server_id", "slot", "cpu_required", "memory_required"):
            tasks.setdefault(server, []).append(task)
        pool, left, wave, joined = servers.column("pool_id")[0].as_py(), servers.column("server_id").to_pylist(), 0, True
        while left and joined:
            wave, joined, moved, hidden, waiting = wave + 1, False, [], [], []
            hosts = set()
            for server in left:
                j = place.get(server)
                if j in hosts:
                    waiting.append(server)
                    continue
                free, own = None if j is None else fleet.hide(j), []
                for slot, cpu, memory in tasks.get(server, ()):
                    to = -1 if cpu is None or memory is None else fleet.place(cpu, memory)
                    if to < 0:
                        break
                    own.append((to, cpu, memory, slot))
                if len(own) < len(tasks.get(server, ())):
                    for to, cpu, memory, _ in reversed(own):
                        fleet.take(to, -cpu, -memory)
                    if j is not None:
                        fleet.show(j, free)
                    waiting.append(server)
                    continue
                joined = True
                moved += own
                hosts.update(to for to, *_ in own)
                if j is not None:
                    hidden.append((j, free))
                yield pool, server, None, wave, None
                for to, _, _, slot in own:
                    yield pool, server, slot, wave, fleet.ids[to]
            for to, cpu, memory, _ in reversed(moved):
                fleet.take(to, -cpu, -memory)
            for j, free in hidden:
                fleet.show(j, free)
            left = waiting
        for server in left:
            yield pool, server, None, None, None

    servers = room.select("pool_id", "server_seq", "server_id", "cpu_free", "memory_free", "cpu_used")
    return by_pool(servers, running, lambda servers, stream: _batches(waves(servers, stream), "pool_id server_id slot wave temporary_server_id"),
                   "pool_id bigint, server_id string, slot bigint, wave bigint, temporary_server_id string", SERVER_ORDER, ["server_id", "slot"])


def level_load(room: DataFrame, running: DataFrame) -> DataFrame:
    """Where each running task ends when tasks move within their pool until no single move evens out the CPU load.

    A task may move to a server that it fits and that is then less loaded than
    its server was before.  Tasks are tried in turn, the largest first: if the
    least loaded server with room is no gain, no other is.
    """
    def moves(servers: pa.Table, stream: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fleet, tasks = _fleet("least_loaded", _usable(servers)), list(_rows(stream, *MOVE_COLUMNS.split()[:-1]))
        place = {server: j for j, server in enumerate(fleet.ids)}
        # Servers with an unknown capacity take nothing, but their tasks can leave.
        outside = {s: used for s, used in zip(servers.column("server_id").to_pylist(), servers.column("cpu_used").to_pylist(), strict=True) if s not in place}
        at = [task[1] for task in tasks]
        movable = [i for i, t in enumerate(tasks) if t[4] is not None and t[5] is not None and t[4] > 0 and t[5] >= 0]
        movable.sort(key=lambda i: -tasks[i][4])
        moved = True
        while moved:
            moved = False
            for i in movable:
                cpu, memory, home = *tasks[i][4:], place.get(at[i])
                hidden = None if home is None else fleet.hide(home)
                to = fleet.choose(cpu, memory)
                if home is not None:
                    fleet.show(home, hidden)
                if to < 0 or fleet.cpu_used[to] + cpu >= (outside[at[i]] if home is None else fleet.cpu_used[home]):
                    continue
                fleet.take(to, cpu, memory)
                if home is None:
                    outside[at[i]] -= cpu
                else:
                    fleet.take(home, -cpu, -memory)
                at[i], moved = fleet.ids[to], True
        for task, server in zip(tasks, at, strict=True):
            yield *task, server

    servers = room.select("pool_id", "server_seq", "server_id", "cpu_free", "memory_free", "cpu_used")
    return by_pool(servers, running, lambda servers, stream: _batches(moves(servers, stream), MOVE_COLUMNS), MOVES, SERVER_ORDER, ["server_id", "slot"])
