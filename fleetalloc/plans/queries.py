"""End-to-end jobs: each reads the input tables from ``data_dir`` and returns its result.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds one
Parquet table per input (``task_records.parquet``, ``server_inventory.parquet``
...).  Results are lazy DataFrames; the caller decides where they go.  Jobs
that must keep intermediate tables between rounds write them below the
session's shared checkpoint folder.

The building blocks are:

* the backlog: task records typed into pending tasks (``ingest_tasks``),
* the headroom: per server, capacity minus what its running tasks use,
* the ledger: the running tasks as flat rows with their slot,
* placement: the pool-by-pool, order-dependent best-fit and least-loaded runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetalloc.operators import backlog as bl
from fleetalloc.operators import capacity as cap
from fleetalloc.operators import fleet_studies as fs
from fleetalloc.operators import ledger as led
from fleetalloc.operators import matching as mt
from fleetalloc.operators import submissions as sub
from fleetalloc.operators.allocation import allocate, allocate_policies, audit_messages, result_pairs
from fleetalloc.sources import envelopes as env
from fleetalloc.session import new_work_dir, stage
from fleetalloc.sources.tables import read_input


# ---------------------------------------------------------------- inputs

def backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pending backlog, lazily: records with a pool, one row per distinct seq."""
    return bl.ingest_tasks(read_input(spark, data_dir, "task_records"))[0]


def inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw server inventory with its declared schema."""
    return read_input(spark, data_dir, "server_inventory")


def room(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headroom table, lazily."""
    return cap.headroom(inventory(spark, data_dir))


def decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision log with its declared schema."""
    return read_input(spark, data_dir, "decisions")


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving tasks with a pool, one row per distinct arrival_seq."""
    return bl.clean_arrivals(read_input(spark, data_dir, "task_arrivals"))


# Jobs that read a derived table in more than one branch read it as a table
# written once below the shared folder, so the scan and the de-duplicating
# shuffle behind it run once per job instead of once per branch.

def backlog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backlog written once for this job and read back."""
    return stage(backlog(spark, data_dir), "backlog")


def room_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headroom written once for this job and read back."""
    return stage(room(spark, data_dir), "headroom")


def arrivals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean arrivals written once for this job and read back."""
    return stage(arrivals(spark, data_dir), "arrivals")


# ---------------------------------------------------------------- sources and sinks

def tasks_ingest(spark, data_dir):
    """The pending backlog: one row per distinct seq of records with a pool."""
    return backlog(spark, data_dir)


def servers_unnest(spark, data_dir):
    """The running-task ledger flattened from the nested inventory."""
    return cap.unnest_servers(inventory(spark, data_dir))[1]


def capacity_snapshot(spark, data_dir):
    """The headroom table: per server use and free CPU and memory."""
    return room(spark, data_dir)


def task_batches_write(spark, data_dir):
    """One JSON request envelope per submission batch."""
    return env.write_batches(read_input(spark, data_dir, "submissions"))


def task_batches_read(spark, data_dir):
    """Stored envelopes as one row per task item."""
    return env.read_batches(read_input(spark, data_dir, "envelopes"))[0]


def envelope_priority_sort(spark, data_dir):
    """Stored envelopes rewritten with their items by priority."""
    return env.sort_envelopes(read_input(spark, data_dir, "envelopes"))


# ---------------------------------------------------------------- projections

def submissions_parse(spark, data_dir):
    """Submissions with the leading integer of the priority text, else null."""
    return sub.parse_submissions(read_input(spark, data_dir, "submissions"))


def submission_intake(spark, data_dir):
    """Parsed and labelled submissions, numbered in entry order per batch."""
    return sub.intake(read_input(spark, data_dir, "submissions"))


def submission_priority_listing(spark, data_dir):
    """Each batch ranked by parsed priority, highest first, ties latest first, labelled."""
    return sub.priority_listing(read_input(spark, data_dir, "submissions"))


def task_listing(spark, data_dir):
    """Backlog rows labelled '<id> - Priority: <p>', numbered in backlog order per pool."""
    return bl.task_listing(backlog_table(spark, data_dir))


def allocation_report(spark, data_dir):
    """One audit row per logged decision with its result and message texts."""
    return led.allocation_report(decisions(spark, data_dir))


# ---------------------------------------------------------------- usage and headroom

def server_cpu_usage(spark, data_dir):
    """Per server: running task count and CPU in use, idle servers at 0."""
    return cap.server_usage(inventory(spark, data_dir)).select("pool_id", "server_id", "n_tasks", "cpu_used")


def server_memory_usage(spark, data_dir):
    """Per server: running task count and memory in use, idle servers at 0."""
    return cap.server_usage(inventory(spark, data_dir)).select("pool_id", "server_id", "n_tasks", "memory_used")


def idle_servers(spark, data_dir):
    """Servers that run no task."""
    return cap.idle_servers(inventory(spark, data_dir))


def overcommitted_servers(spark, data_dir):
    """Servers with negative free CPU or memory."""
    return cap.overcommitted_servers(room(spark, data_dir))


def least_loaded_server(spark, data_dir):
    """Per pool the server with the least absolute CPU in use."""
    return cap.least_loaded_server(room(spark, data_dir))


def pool_balance(spark, data_dir):
    """Per pool pending demand against fleet capacity, use and headroom."""
    return cap.pool_balance(backlog(spark, data_dir), room(spark, data_dir))


# ---------------------------------------------------------------- matching on the snapshot

def can_allocate(spark, data_dir):
    """Whether each logged placement still fits its server on the current headroom."""
    return mt.can_allocate(decisions(spark, data_dir), room(spark, data_dir))


def available_servers(spark, data_dir):
    """Every (task, server) pair of one pool where the task fits now."""
    return mt.available_servers(backlog(spark, data_dir), room(spark, data_dir))


def unplaceable_tasks(spark, data_dir):
    """Backlog tasks that fit no server of their pool now."""
    return mt.unplaceable_tasks(backlog_table(spark, data_dir), room(spark, data_dir))


def best_fit_candidate(spark, data_dir):
    """Per task the fitting server left with the least CPU, on the unchanged snapshot."""
    return mt.best_fit_candidate(backlog_table(spark, data_dir), room(spark, data_dir))


def least_loaded_candidate(spark, data_dir):
    """Per task the fitting server with the least CPU in use, on the unchanged snapshot."""
    return mt.least_loaded_candidate(backlog_table(spark, data_dir), room(spark, data_dir))


def feasible_server_counts(spark, data_dir):
    """Per task the number of servers it fits and of servers in its pool."""
    return mt.feasible_server_counts(backlog_table(spark, data_dir), room_table(spark, data_dir))


def priority_best_fit_recommendations(spark, data_dir):
    """For each pending task, in priority order per pool, the tightest server that fits now."""
    b = backlog_table(spark, data_dir)
    c = mt.with_candidates(bl.sort_by_priority(b), room(spark, data_dir), backlog=b)
    return c.select("pool_id", "seq", "position", "task_id", "priority", "cpu_required", "memory_required",
                    F.col("bf_server_id").alias("server_id"), F.col("bf_cpu_left").alias("cpu_left"))


def deadline_best_fit_recommendations(spark, data_dir):
    """Each pending task in deadline order per pool with the tightest server that fits now."""
    b = backlog_table(spark, data_dir)
    c = mt.with_candidates(bl.sort_by_deadline(b), room(spark, data_dir), backlog=b)
    return c.select("pool_id", "seq", "position", "task_id", "deadline", "cpu_required", "memory_required",
                    F.col("bf_server_id").alias("server_id"), F.col("bf_cpu_left").alias("cpu_left"))


# ---------------------------------------------------------------- ordering

def sort_by_priority(spark, data_dir):
    """Position per pool by priority, highest first, ties latest first."""
    return bl.sort_by_priority(backlog_table(spark, data_dir)).select(
        "pool_id", "seq", "task_id", "priority", "position")


def sort_by_deadline(spark, data_dir):
    """Position per pool by deadline, earliest first, ties latest first."""
    return bl.sort_by_deadline(backlog_table(spark, data_dir)).select(
        "pool_id", "seq", "task_id", "deadline", "position")


def deadline_then_priority_order(spark, data_dir):
    """The deadline order followed by the priority order, as chaining the two sorts gives."""
    return bl.deadline_then_priority(backlog_table(spark, data_dir)).select(
        "pool_id", "seq", "task_id", "priority", "deadline", "position")


def global_priority_rank(spark, data_dir):
    """One priority order over the whole backlog."""
    return bl.sort_by_priority(backlog_table(spark, data_dir), group=()).select(
        "pool_id", "seq", "task_id", "priority", "position")


def global_deadline_rank(spark, data_dir):
    """One deadline order over the whole backlog."""
    return bl.sort_by_deadline(backlog_table(spark, data_dir), group=()).select(
        "pool_id", "seq", "task_id", "deadline", "position")


def _merge(spark, data_dir, key, direction):
    """Backlog and arrivals merged into one order of ``key`` per pool."""
    left = backlog_table(spark, data_dir).select("pool_id", F.col("seq").alias("id"), "task_id", key)
    right = arrivals_table(spark, data_dir).select("pool_id", F.col("arrival_seq").alias("id"), "task_id", key)
    return bl.merge_ranked(left, right, key, direction)


def merge_by_priority(spark, data_dir):
    """Backlog and arrivals in one priority order per pool, arrivals first on ties."""
    return _merge(spark, data_dir, "priority", "desc_nulls_last")


def merge_by_deadline(spark, data_dir):
    """Backlog and arrivals in one deadline order per pool, arrivals first on ties."""
    return _merge(spark, data_dir, "deadline", "asc_nulls_last")


def tasks_append(spark, data_dir):
    """The backlog plus arrivals numbered after each pool's last seq."""
    return bl.append_tasks(backlog_table(spark, data_dir), arrivals_table(spark, data_dir))


def repeated_task_ids(spark, data_dir):
    """Task ids found in two or more rows of one pool's backlog."""
    return bl.repeated_task_ids(backlog(spark, data_dir))


# ---------------------------------------------------------------- ledger and decision log

def assign_tasks(spark, data_dir):
    """The running-task ledger plus the accepted logged decisions."""
    ledger = stage(cap.unnest_servers(inventory(spark, data_dir))[1], "ledger")
    return led.assign_tasks(ledger, decisions(spark, data_dir))


def inventory_update(spark, data_dir):
    """The nested inventory with accepted decisions appended to each server's list."""
    unique = stage(cap.unique_servers(inventory(spark, data_dir)), "inventory")
    return led.inventory_update(unique, decisions(spark, data_dir))


def allocation_map(spark, data_dir):
    """The latest logged decision per pool and task id."""
    return led.allocation_map(decisions(spark, data_dir))


# ---------------------------------------------------------------- placement

def pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task records with a pool, copies not yet removed, for placement in ``seq`` order.

    Placement drops the copies itself (``skip_copies``) after its own
    shuffle, which saves the separate de-duplicating shuffle of the backlog.
    """
    return read_input(spark, data_dir, "task_records").where(F.col("pool_id").isNotNull())


def _placed(spark, data_dir, policy, r=None, keep=()):
    """One placement run in backlog order over the task records."""
    return allocate(pending_records(spark, data_dir), r if r is not None else room(spark, data_dir), policy,
                    keep=keep, skip_copies=True)


def allocate_best_fit(spark, data_dir):
    """Each pool's backlog packed onto the tightest fitting servers, in backlog order."""
    return _placed(spark, data_dir, "best_fit")


def allocate_least_loaded(spark, data_dir):
    """Each pool's backlog spread onto the least loaded fitting servers, in backlog order."""
    return _placed(spark, data_dir, "least_loaded")


PRIORITY_ORDER = [("priority", "desc_nulls_last"), ("seq", "desc_nulls_last")]
DEADLINE_ORDER = [("deadline", "asc_nulls_last"), ("seq", "desc_nulls_last")]


def _ranked_first(spark, data_dir, sort, policy, extra):
    """Placement in a ranked order: the placement's own per-pool sort does the
    ranking and numbers the tasks, so the backlog is shuffled once."""
    out = allocate(pending_records(spark, data_dir), room(spark, data_dir), policy, sort=sort,
                   keep=[extra], skip_copies=True, position="position")
    return out.select("pool_id", "seq", "position", "task_id", "cpu_required", "memory_required", extra,
                      "server_id")


def priority_first_best_fit(spark, data_dir):
    """Best-fit placement in priority order."""
    return _ranked_first(spark, data_dir, PRIORITY_ORDER, "best_fit", "priority")


def priority_first_least_loaded(spark, data_dir):
    """Least-loaded placement in priority order."""
    return _ranked_first(spark, data_dir, PRIORITY_ORDER, "least_loaded", "priority")


def deadline_first_best_fit(spark, data_dir):
    """Best-fit placement in deadline order."""
    return _ranked_first(spark, data_dir, DEADLINE_ORDER, "best_fit", "deadline")


def deadline_first_least_loaded(spark, data_dir):
    """Least-loaded placement in deadline order."""
    return _ranked_first(spark, data_dir, DEADLINE_ORDER, "least_loaded", "deadline")


def best_fit_audit(spark, data_dir):
    """The best-fit run's console line per decision, numbered in run order per pool.

    The placement pass numbers the tasks as it takes them, so no ranking pass
    is needed.
    """
    out = audit_messages(allocate(pending_records(spark, data_dir), room(spark, data_dir), "best_fit",
                                  skip_copies=True, position="position"))
    return out.select("pool_id", "seq", "position", "task_id", "message")


def least_loaded_results(spark, data_dir):
    """The least-loaded run's result pair per task, numbered in run order per pool."""
    out = result_pairs(allocate(pending_records(spark, data_dir), room(spark, data_dir), "least_loaded",
                                skip_copies=True, position="position"))
    return out.select("pool_id", "seq", "position", "task_id", "result")


def best_fit_allocation_map(spark, data_dir):
    """The best-fit run's result map: per pool and task id, the outcome of its last copy."""
    out = _placed(spark, data_dir, "best_fit")
    return led.latest_outcome(out).select("pool_id", "task_id", "server_id")


def allocation_map_upsert(spark, data_dir):
    """The decision log's result map with a new best-fit run merged in by (pool_id, task_id)."""
    old = led.allocation_map(decisions(spark, data_dir))
    run = led.latest_outcome(_placed(spark, data_dir, "best_fit"))
    return led.allocation_map_upsert(old, run)


def leftover_backlog(spark, data_dir):
    """Tasks the best-fit run rejected, ranked by priority per pool for the next run."""
    out = _placed(spark, data_dir, "best_fit", keep=["priority", "deadline"])
    rejected = stage(out.where(F.col("server_id").isNull()), "rejected")
    return bl.sort_by_priority(rejected).select(
        "pool_id", "seq", "position", "task_id", "cpu_required", "memory_required", "priority", "deadline")


def headroom_after(r: DataFrame, allocations: DataFrame) -> DataFrame:
    """Headroom once the placed tasks of a run are added to what each server runs.

    Equal to the headroom of the ledger extended by ``assign_tasks``, but the
    placed tasks are summed per server (partial aggregate) instead of
    re-exploding the whole ledger.
    """
    return cap.with_load(r, cap.added_load(allocations))


def headroom_after_best_fit(spark, data_dir):
    """Each server's load and headroom once the best-fit run's placed tasks are added."""
    r = room_table(spark, data_dir)
    return headroom_after(r, _placed(spark, data_dir, "best_fit", r))


def headroom_after_least_loaded(spark, data_dir):
    """Each server's load and headroom once the least-loaded run's placed tasks are added."""
    r = room_table(spark, data_dir)
    return headroom_after(r, _placed(spark, data_dir, "least_loaded", r))


def policy_comparison(spark, data_dir):
    """Per pool, how best fit and least loaded differ on the same backlog and headroom.

    Both policies run side by side in one pass over the sorted backlog.
    """
    both = allocate_policies(pending_records(spark, data_dir), room(spark, data_dir),
                             {"bf": "best_fit", "ll": "least_loaded"}, skip_copies=True)
    z = F.lit(0).cast("bigint")
    return both.groupBy("pool_id").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.count("bf").alias("placed_best_fit"),
        F.count("ll").alias("placed_least_loaded"),
        F.coalesce(F.sum(F.when(F.col("bf").isNotNull(), F.col("cpu_required"))), z).alias("cpu_placed_best_fit"),
        F.coalesce(F.sum(F.when(F.col("ll").isNotNull(), F.col("cpu_required"))), z).alias("cpu_placed_least_loaded"),
        F.count(F.when(~F.col("bf").eqNullSafe(F.col("ll")), 1)).alias("n_differ"),
    )


def incremental(spark: SparkSession, data_dir: str, policy: str, work_dir: str | None = None) -> DataFrame:
    """Place the backlog, commit it to the ledger, then place the arrivals against what is left.

    Each round's allocations and the ledger after it are written as tables
    below ``work_dir`` (default: a fresh folder in the shared checkpoint
    folder), which also cuts the lineage between rounds.  Arrivals are
    numbered as ``tasks_append`` numbers them.  Splitting the work this way
    gives the same rows as one run over the appended backlog.
    """
    out = new_work_dir(spark, f"incremental-{policy}", base=work_dir)
    inv = inventory(spark, data_dir)
    ledger = cap.unnest_servers(inv)[1]
    b = backlog_table(spark, data_dir)
    r = room_table(spark, data_dir)

    round1 = allocate(b, r, policy).withColumn("arrival_seq", F.lit(None).cast("bigint"))
    round1.write.mode("overwrite").parquet(f"{out}/round1/allocations")
    round1 = spark.read.parquet(f"{out}/round1/allocations")
    led.assign_tasks(ledger, led.placed_as_decisions(round1)).write.mode("overwrite").parquet(f"{out}/round1/ledger")
    ledger1 = spark.read.parquet(f"{out}/round1/ledger")

    numbered = bl.append_tasks(b, arrivals_table(spark, data_dir)).where(F.col("arrival_seq").isNotNull())
    # The headroom of the ledger after round 1: the snapshot plus round 1's
    # placed tasks, summed per server, which equals re-aggregating the ledger.
    room1 = headroom_after(r, round1)
    round2 = allocate(numbered, room1, policy, keep=["arrival_seq"])
    round2.write.mode("overwrite").parquet(f"{out}/round2/allocations")
    round2 = spark.read.parquet(f"{out}/round2/allocations")
    led.assign_tasks(ledger1, led.placed_as_decisions(round2)).write.mode("overwrite").parquet(f"{out}/round2/ledger")

    cols = ["pool_id", "seq", "arrival_seq", "task_id", "cpu_required", "memory_required", "server_id"]
    return round1.select(*cols).unionByName(round2.select(*cols))


def incremental_best_fit(spark, data_dir):
    """Best fit for the backlog, committed, then for the arrivals against what is left."""
    return incremental(spark, data_dir, "best_fit")


def incremental_least_loaded(spark, data_dir):
    """Least loaded for the backlog, committed, then for the arrivals against what is left."""
    return incremental(spark, data_dir, "least_loaded")


def capacity_shortfall(spark, data_dir):
    """Per pool, what a best-fit run could not place against what its fleet still has free.

    One row per pool of the backlog: tasks placed and rejected, the summed
    non-null demand of the rejected tasks, and the free CPU and memory left on
    the pool's servers after the run (negative headroom counts as 0; a server
    with an unknown CPU or memory capacity can take nothing and is skipped).  Rejected demand above the free
    capacity is capacity the pool lacks; rejected demand below it was stopped
    by fragmentation (no single server had room).
    """
    r = room_table(spark, data_dir)
    placed = stage(_placed(spark, data_dir, "best_fit", r), "best-fit-run")
    after = headroom_after(r, placed)
    z = F.lit(0).cast("bigint")
    rejected = F.col("server_id").isNull()
    demand = placed.groupBy("pool_id").agg(
        F.count(F.when(~rejected, 1)).alias("n_placed"),
        F.count(F.when(rejected, 1)).alias("n_rejected"),
        F.coalesce(F.sum(F.when(rejected, F.col("cpu_required"))), z).alias("cpu_rejected"),
        F.coalesce(F.sum(F.when(rejected, F.col("memory_required"))), z).alias("memory_rejected"),
    )
    usable = after.where(F.col("cpu_free").isNotNull() & F.col("memory_free").isNotNull())
    free = usable.groupBy("pool_id").agg(
        F.coalesce(F.sum(F.greatest(F.col("cpu_free"), z)), z).alias("cpu_free_after"),
        F.coalesce(F.sum(F.greatest(F.col("memory_free"), z)), z).alias("memory_free_after"),
    )
    out = demand.join(free, on="pool_id", how="left")
    return out.select(
        "pool_id", "n_placed", "n_rejected", "cpu_rejected", "memory_rejected",
        F.coalesce("cpu_free_after", z).alias("cpu_free_after"),
        F.coalesce("memory_free_after", z).alias("memory_free_after"),
        F.greatest(F.col("cpu_rejected") - F.coalesce("cpu_free_after", z), z).alias("cpu_short"),
        F.greatest(F.col("memory_rejected") - F.coalesce("memory_free_after", z), z).alias("memory_short"),
    )


# ---------------------------------------------------------------- fleet studies

def fleet_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planned changes of all fleet plans."""
    return fs.unique_changes(read_input(spark, data_dir, "fleet_changes"))


def placement_what_if(spark, data_dir):
    """For each fleet plan and pool, how many tasks a best-fit run would place with and without it."""
    r, changes = room_table(spark, data_dir), fleet_changes(spark, data_dir)
    placed = stage(fs.placements_by_plan(pending_records(spark, data_dir), r, changes), "plan-allocations")
    return fs.plan_outcomes(placed, r, changes)


def server_loss_impact(spark, data_dir):
    """For each server, what of its running tasks the rest of its pool could not take over."""
    return fs.server_losses(room_table(spark, data_dir), cap.unnest_servers(inventory(spark, data_dir))[1])


def overload_relief(spark, data_dir):
    """Running tasks to move off overcommitted servers, and the server that each goes to."""
    return fs.relieve(room_table(spark, data_dir), cap.unnest_servers(inventory(spark, data_dir))[1])


def placement_fragmentation(spark, data_dir):
    """The tasks a best-fit run rejects, and whether their pool had the room in total but on no single server."""
    return fs.rejections(pending_records(spark, data_dir), room(spark, data_dir))


def fleet_repack(spark, data_dir):
    """Where each running task would run if its pool were emptied and packed anew by best fit."""
    servers, ledger = cap.unnest_servers(inventory(spark, data_dir))
    return fs.repack(servers, ledger)


def server_utilisation(spark, data_dir):
    """Per server the share of CPU and memory in use now and after a run of each policy.

    Both policies run side by side in one pass.  A share is null where the
    capacity is null or 0, and above 1 on an overcommitted server.
    """
    r = room_table(spark, data_dir)
    runs = {"best_fit": "best_fit", "least_loaded": "least_loaded"}
    placed = stage(allocate_policies(pending_records(spark, data_dir), r, runs, skip_copies=True), "both-runs")

    def shares(headroom: DataFrame, when: str) -> list:
        return [F.try_divide(headroom[f"{what}_used"], headroom[f"{what}_capacity"]).alias(f"{what}_share_{when}") for what in ("cpu", "memory")]

    out = r.select("pool_id", "server_id", *shares(r, "now"))
    for run in runs:
        after = headroom_after(r, placed.withColumn("server_id", F.col(run)))
        out = out.join(after.select("pool_id", "server_id", *shares(after, run)), ["pool_id", "server_id"])
    return out


def pool_skew_report(spark, data_dir):
    """Per pool its share of the backlog, its servers, and its share of all fit tests that testing every server for every task takes."""
    tasks = backlog(spark, data_dir).groupBy("pool_id").agg(F.count(F.lit(1)).alias("n_tasks"))
    servers = cap.unique_servers(inventory(spark, data_dir)).groupBy("pool_id").agg(F.count(F.lit(1)).alias("n_servers"))
    pools = stage(tasks.join(servers, "pool_id", "left").na.fill(0).withColumn("pass_length", F.col("n_tasks") * F.col("n_servers")), "pool-sizes")
    total = pools.agg(F.sum("n_tasks").alias("tasks"), F.sum(F.col("pass_length").cast("double")).alias("tests")).first()
    return pools.select("pool_id", "n_tasks", (F.col("n_tasks") / F.lit(total.tasks)).alias("backlog_share"), "n_servers", "pass_length",
                        (F.col("pass_length") / F.lit(total.tests or 1.0)).alias("pass_share"))


def fleet_growth_plan(spark, data_dir, cpu_capacity=64_000, memory_capacity=262_144):
    """Per pool, how many further servers of this size its backlog needs."""
    return fs.growth(pending_records(spark, data_dir), room(spark, data_dir), cpu_capacity, memory_capacity)


def decisions_revalidate(spark, data_dir):
    """The logged decisions brought up to date with today's fleet: placements that still fit stay, all other tasks are placed anew."""
    return fs.revalidate(decisions(spark, data_dir), room_table(spark, data_dir))


def maintenance_waves(spark, data_dir):
    """The wave in which each server can be down for maintenance; null if its tasks find no place elsewhere."""
    found = fs.maintenance_waves(room(spark, data_dir), cap.unnest_servers(inventory(spark, data_dir))[1])
    return found.filter("slot IS NULL").select("pool_id", "server_id", "wave")


def load_levelling(spark, data_dir):
    """Where each running task should run so that the CPU load within its pool is even."""
    return fs.level_load(room(spark, data_dir), cap.unnest_servers(inventory(spark, data_dir))[1])


def capacity_due(spark, data_dir):
    """Per pool and deadline, the demand due by then against the free capacity of the pool's servers.

    A server that is overcommitted, or of unknown capacity, has no free capacity.
    Demand is summed per deadline first, so the running sums pass over one row for each.
    """
    zero = F.lit(0).cast("bigint")
    due = backlog(spark, data_dir).filter("deadline IS NOT NULL").groupBy("pool_id", "deadline").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("cpu_required"), zero).alias("cpu"), F.coalesce(F.sum("memory_required"), zero).alias("memory"))
    until = Window.partitionBy("pool_id").orderBy("deadline").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    free = room(spark, data_dir).filter("cpu_free >= 0 AND memory_free >= 0").groupBy("pool_id").agg(
        F.sum("cpu_free").alias("cpu_free"), F.sum("memory_free").alias("memory_free"))
    sums = due.select("pool_id", "deadline", F.sum("n").over(until).alias("n_due"), F.sum("cpu").over(until).alias("cpu_due"), F.sum("memory").over(until).alias("memory_due"))
    missing = [F.greatest(F.col(f"{c}_due") - F.coalesce(f"{c}_free", zero), zero).alias(f"{c}_missing") for c in ("cpu", "memory")]
    return sums.join(free, "pool_id", "left").select("pool_id", "deadline", "n_due", "cpu_due", "memory_due", *missing)
