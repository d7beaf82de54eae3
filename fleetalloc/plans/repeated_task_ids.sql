-- Task ids found in two or more backlog rows of one pool.
WITH backlog AS (
  SELECT DISTINCT pool_id, seq, task_id, cpu_required, memory_required, priority, deadline,
         'pending' AS status, arrived_at
  FROM task_records WHERE pool_id IS NOT NULL
)
SELECT pool_id, task_id, count(*) AS n_rows, min(seq) AS first_seq, max(seq) AS last_seq
FROM backlog GROUP BY pool_id, task_id HAVING count(*) >= 2
