-- Backlog and arrivals merged into one deadline order per pool, arrivals first on ties.
WITH backlog AS (
  SELECT DISTINCT pool_id, seq, task_id, cpu_required, memory_required, priority, deadline,
         'pending' AS status, arrived_at
  FROM task_records WHERE pool_id IS NOT NULL
), arr AS (SELECT DISTINCT * FROM task_arrivals WHERE pool_id IS NOT NULL),
both_sides AS (
  SELECT pool_id, 'left' AS side, seq AS id, task_id, deadline FROM backlog
  UNION ALL SELECT pool_id, 'right', arrival_seq, task_id, deadline FROM arr
)
SELECT *, row_number() OVER (PARTITION BY pool_id ORDER BY deadline ASC NULLS LAST,
                             CASE WHEN side = 'right' THEN 0 ELSE 1 END, id DESC) AS position
FROM both_sides
