-- Per pool and deadline, the demand due by then and what of it the free capacity doesn't cover.
WITH backlog AS (
  SELECT DISTINCT pool_id, seq, task_id, cpu_required, memory_required, priority, deadline,
         'pending' AS status, arrived_at
  FROM task_records WHERE pool_id IS NOT NULL
), inv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY server_seq) AS rn FROM server_inventory
  ) WHERE rn = 1
), room AS (
  SELECT pool_id, server_seq, server_id, cpu_capacity, memory_capacity,
         coalesce(len(tasks), 0)::BIGINT AS n_tasks,
         coalesce(list_sum(list_transform(tasks, lambda t: coalesce(t.cpu_required, 0))), 0)::BIGINT AS cpu_used,
         coalesce(list_sum(list_transform(tasks, lambda t: coalesce(t.memory_required, 0))), 0)::BIGINT AS memory_used,
         cpu_capacity - coalesce(list_sum(list_transform(tasks, lambda t: coalesce(t.cpu_required, 0))), 0)::BIGINT AS cpu_free,
         memory_capacity - coalesce(list_sum(list_transform(tasks, lambda t: coalesce(t.memory_required, 0))), 0)::BIGINT AS memory_free
  FROM inv
),
free AS (
  SELECT pool_id, sum(cpu_free) AS cpu_free, sum(memory_free) AS memory_free
  FROM room WHERE cpu_free >= 0 AND memory_free >= 0 GROUP BY pool_id
), due AS (
  SELECT d.pool_id, d.deadline, count(*) AS n_due, coalesce(sum(b.cpu_required), 0) AS cpu_due, coalesce(sum(b.memory_required), 0) AS memory_due
  FROM (SELECT DISTINCT pool_id, deadline FROM backlog WHERE deadline IS NOT NULL) d
  JOIN backlog b ON b.pool_id = d.pool_id AND b.deadline <= d.deadline
  GROUP BY d.pool_id, d.deadline
)
SELECT due.pool_id, deadline, n_due, cpu_due::BIGINT AS cpu_due, memory_due::BIGINT AS memory_due,
       greatest(cpu_due - coalesce(cpu_free, 0), 0)::BIGINT AS cpu_missing,
       greatest(memory_due - coalesce(memory_free, 0), 0)::BIGINT AS memory_missing
FROM due LEFT JOIN free ON free.pool_id = due.pool_id
