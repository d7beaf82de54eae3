-- Per task, in deadline order per pool, the fitting server left with the least CPU.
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
), cand AS (
  SELECT t.pool_id, t.seq, s.server_id, s.server_seq, s.cpu_free, s.cpu_used,
         row_number() OVER (PARTITION BY t.seq ORDER BY s.cpu_free, s.server_seq) AS bf,
         row_number() OVER (PARTITION BY t.seq ORDER BY s.cpu_used, s.server_seq) AS ll
  FROM backlog t JOIN room s
    ON s.pool_id = t.pool_id AND s.cpu_free >= t.cpu_required AND s.memory_free >= t.memory_required
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pool_id ORDER BY deadline ASC NULLS LAST, seq DESC) AS position
  FROM backlog
)
SELECT r.pool_id, r.seq, r.position, r.task_id, r.deadline, r.cpu_required, r.memory_required,
       c.server_id, c.cpu_free - r.cpu_required AS cpu_left
FROM ranked r LEFT JOIN cand c ON c.seq = r.seq AND c.bf = 1
