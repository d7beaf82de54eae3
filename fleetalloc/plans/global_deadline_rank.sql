-- Deadline order over the whole backlog.
WITH backlog AS (
  SELECT DISTINCT pool_id, seq, task_id, cpu_required, memory_required, priority, deadline,
         'pending' AS status, arrived_at
  FROM task_records WHERE pool_id IS NOT NULL
)
SELECT pool_id, seq, task_id, deadline, row_number() OVER (ORDER BY deadline ASC NULLS LAST, seq DESC) AS position
FROM backlog
