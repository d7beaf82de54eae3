-- The ledger plus accepted decisions, slots continuing per server.
WITH inv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY server_seq) AS rn FROM server_inventory
  ) WHERE rn = 1
), ledger AS (
  SELECT pool_id, server_id, i::BIGINT AS slot, tasks[i + 1].task_id AS task_id,
         tasks[i + 1].cpu_required AS cpu_required, tasks[i + 1].memory_required AS memory_required
  FROM (SELECT pool_id, server_id, tasks, unnest(range(len(tasks))) AS i FROM inv WHERE len(tasks) > 0)
),
last AS (SELECT pool_id, server_id, max(slot) AS last_slot FROM ledger GROUP BY pool_id, server_id)
SELECT pool_id, server_id, slot, task_id, cpu_required, memory_required FROM ledger
UNION ALL
SELECT d.pool_id, d.server_id,
       coalesce(l.last_slot, -1) + row_number() OVER (PARTITION BY d.pool_id, d.server_id ORDER BY d.seq) AS slot,
       d.task_id, d.cpu_required, d.memory_required
FROM decisions d LEFT JOIN last l ON l.pool_id = d.pool_id AND l.server_id = d.server_id
WHERE d.server_id IS NOT NULL
