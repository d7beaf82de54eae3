-- The nested inventory with accepted decisions appended to each server's list.
WITH inv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY server_seq) AS rn FROM server_inventory
  ) WHERE rn = 1
),
added AS (
  SELECT d.pool_id, d.server_id,
         list({'task_id': d.task_id, 'cpu_required': d.cpu_required, 'memory_required': d.memory_required}
              ORDER BY d.seq) AS extra
  FROM decisions d JOIN inv i ON i.pool_id = d.pool_id AND i.server_id = d.server_id
  WHERE d.server_id IS NOT NULL
  GROUP BY d.pool_id, d.server_id
)
SELECT i.server_seq, i.pool_id, i.server_id, i.cpu_capacity, i.memory_capacity,
       CASE WHEN a.extra IS NULL THEN i.tasks ELSE list_concat(coalesce(i.tasks, []), a.extra) END AS tasks
FROM inv i LEFT JOIN added a ON a.pool_id = i.pool_id AND a.server_id = i.server_id
