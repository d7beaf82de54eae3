-- Servers with a null or empty task list.
WITH inv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY server_seq) AS rn FROM server_inventory
  ) WHERE rn = 1
)
SELECT pool_id, server_seq, server_id, cpu_capacity, memory_capacity FROM inv WHERE coalesce(len(tasks), 0) = 0
