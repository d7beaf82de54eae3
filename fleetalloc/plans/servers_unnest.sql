-- The running-task ledger: one row per element of each server's task list.
WITH inv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY server_seq) AS rn FROM server_inventory
  ) WHERE rn = 1
), ledger AS (
  SELECT pool_id, server_id, i::BIGINT AS slot, tasks[i + 1].task_id AS task_id,
         tasks[i + 1].cpu_required AS cpu_required, tasks[i + 1].memory_required AS memory_required
  FROM (SELECT pool_id, server_id, tasks, unnest(range(len(tasks))) AS i FROM inv WHERE len(tasks) > 0)
)
SELECT * FROM ledger
