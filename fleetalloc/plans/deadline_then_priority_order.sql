-- The deadline sort followed by the priority sort.
WITH backlog AS (
  SELECT DISTINCT pool_id, seq, task_id, cpu_required, memory_required, priority, deadline,
         'pending' AS status, arrived_at
  FROM task_records WHERE pool_id IS NOT NULL
)
SELECT pool_id, seq, task_id, priority, deadline,
       row_number() OVER (PARTITION BY pool_id ORDER BY priority DESC NULLS LAST, deadline DESC NULLS FIRST, seq ASC) AS position
FROM backlog
