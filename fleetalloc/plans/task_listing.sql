-- Labelled backlog rows numbered in backlog order per pool.
WITH backlog AS (
  SELECT DISTINCT pool_id, seq, task_id, cpu_required, memory_required, priority, deadline,
         'pending' AS status, arrived_at
  FROM task_records WHERE pool_id IS NOT NULL
)
SELECT pool_id, seq, row_number() OVER (PARTITION BY pool_id ORDER BY seq) AS position, task_id, priority,
       coalesce(task_id, '') || ' - Priority: ' || coalesce(CAST(priority AS VARCHAR), 'NaN') AS label
FROM backlog
