"""Plan shapes that must hold at any scale.

No job joins without an equality key (no Cartesian product, no nested-loop
join), only the placement jobs run Python, and task rows never meet in a
single partition: the whole-table ranks send only one row per partition there.
"""

import pytest

from fleetalloc.plans import queries

PLACEMENT = {
    "allocate_best_fit", "allocate_least_loaded", "priority_first_best_fit", "priority_first_least_loaded",
    "deadline_first_best_fit", "deadline_first_least_loaded", "headroom_after_best_fit",
    "headroom_after_least_loaded", "policy_comparison", "best_fit_allocation_map", "least_loaded_results",
    "best_fit_audit", "leftover_backlog", "allocation_map_upsert", "incremental_best_fit",
    "incremental_least_loaded", "capacity_shortfall",
    "placement_what_if", "server_loss_impact", "overload_relief", "placement_fragmentation", "fleet_repack", "server_utilisation",
    "fleet_growth_plan", "decisions_revalidate", "maintenance_waves", "load_levelling",
}
WHOLE_TABLE = {"global_priority_rank", "global_deadline_rank"}
JOBS = sorted(
    n for n in dir(queries)
    if not n.startswith("_") and n not in {
        "backlog", "inventory", "room", "decisions", "arrivals", "backlog_table", "room_table", "arrivals_table",
        "pending_records",
        "headroom_after", "incremental", "read_input", "allocate", "allocate_policies", "audit_messages",
        "result_pairs", "new_work_dir", "stage",
    } and callable(getattr(queries, n)) and getattr(getattr(queries, n), "__module__", "") == queries.__name__
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_every_job_is_checked():
    assert len(JOBS) >= 50


@pytest.mark.parametrize("job", JOBS)
def test_plan_shape(spark, data_root, job):
    plan = _plan(getattr(queries, job)(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    python = any(op in plan for op in ("PythonMapInArrow", "MapInArrow", "ArrowEvalPython", "BatchEvalPython",
                                       "FlatMapGroupsInPandas", "MapInPandas"))
    if job not in PLACEMENT:
        assert not python, plan
    if job not in WHOLE_TABLE:
        assert "SinglePartition" not in plan, plan
