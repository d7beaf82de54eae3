"""Declared schemas of the input tables and of the tables the jobs write.

Inputs are always read with these schemas, never inferred, so a file with an
extra or re-typed column fails loudly instead of changing results.  They are
DDL strings, which both ``spark.read.schema`` and ``spark.readStream.schema``
accept.
"""

TASK_ELEMENT = "struct<task_id:string,cpu_required:bigint,memory_required:bigint>"

TASK_RECORDS = (
    "pool_id bigint, seq bigint, task_id string, cpu_required bigint, "
    "memory_required bigint, priority bigint, deadline timestamp_ntz, status string, "
    "arrived_at timestamp_ntz"
)

SERVER_INVENTORY = (
    "server_seq bigint, pool_id bigint, server_id string, cpu_capacity bigint, "
    f"memory_capacity bigint, tasks array<{TASK_ELEMENT}>"
)

SUBMISSIONS = (
    "batch_id bigint, seq bigint, task_id string, priority_text string"
)

ENVELOPES = ("batch_id bigint, body string")

TASK_ARRIVALS = (
    "pool_id bigint, arrival_seq bigint, task_id string, cpu_required bigint, "
    "memory_required bigint, priority bigint, deadline timestamp_ntz, "
    "arrived_at timestamp_ntz"
)

DECISIONS = (
    "pool_id bigint, seq bigint, task_id string, cpu_required bigint, "
    "memory_required bigint, server_id string"
)

FLEET_CHANGES = (
    "plan_id bigint, change_seq bigint, pool_id bigint, action string, server_id string, "
    "cpu_capacity bigint, memory_capacity bigint"
)

BY_TABLE = {
    "task_records": TASK_RECORDS,
    "server_inventory": SERVER_INVENTORY,
    "submissions": SUBMISSIONS,
    "envelopes": ENVELOPES,
    "task_arrivals": TASK_ARRIVALS,
    "decisions": DECISIONS,
    "fleet_changes": FLEET_CHANGES,
}
