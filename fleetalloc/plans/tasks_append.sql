-- The backlog plus arrivals numbered after each pool's last seq.
WITH backlog AS (
  SELECT DISTINCT pool_id, seq, task_id, cpu_required, memory_required, priority, deadline,
         'pending' AS status, arrived_at
  FROM task_records WHERE pool_id IS NOT NULL
), arr AS (SELECT DISTINCT * FROM task_arrivals WHERE pool_id IS NOT NULL),
last AS (SELECT pool_id, max(seq) AS last_seq FROM backlog GROUP BY pool_id)
SELECT pool_id, seq, NULL::BIGINT AS arrival_seq, task_id, cpu_required, memory_required, priority, deadline, status
FROM backlog
UNION ALL
SELECT a.pool_id, coalesce(l.last_seq, -1) + row_number() OVER (PARTITION BY a.pool_id ORDER BY a.arrival_seq),
       a.arrival_seq, a.task_id, a.cpu_required, a.memory_required, a.priority, a.deadline, 'pending'
FROM arr a LEFT JOIN last l ON l.pool_id = a.pool_id
