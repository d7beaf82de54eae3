-- Every task and server pair of one pool where the task fits.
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
)
SELECT t.pool_id, t.seq, t.task_id, t.cpu_required, t.memory_required, s.server_id, s.server_seq, s.cpu_free, s.memory_free
FROM backlog t JOIN room s
  ON s.pool_id = t.pool_id AND s.cpu_free >= t.cpu_required AND s.memory_free >= t.memory_required
