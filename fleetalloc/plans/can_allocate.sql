-- Whether each logged placement fits its server's current headroom.
WITH inv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY server_seq) AS rn FROM server_inventory
  ) WHERE rn = 1
), room AS (
  SELECT pool_id, server_seq, server_id, cpu_capacity, memory_capacity,
         coalesce(len(tasks), 0)::BIGINT AS n_tasks,
         coalesce(list_sum(list_transform(tasks, lambda t: coalesce(t.cpu_required, 0))), 0)::BIGINT AS cpu_used,
         coalesce(list_sum(list_transform(tasks, lambda t: coalesce(t.memory_required, 0))), 0)::BIGINT AS memory_used,
         cpu_capacity - coalesce(list_sum(list_transform(tasks, lambda t: coalesce(t.cpu_required, 0))), 0)::BIGINT AS cpu_free,
         memory_capacity - coalesce(list_sum(list_transform(tasks, lambda t: coalesce(t.memory_required, 0))), 0)::BIGINT AS memory_free
  FROM inv
)
SELECT d.pool_id, d.seq, d.task_id, d.server_id, d.cpu_required, d.memory_required, r.cpu_free, r.memory_free,
       coalesce(r.cpu_free >= d.cpu_required AND r.memory_free >= d.memory_required, false) AS fits
FROM decisions d LEFT JOIN room r ON r.pool_id = d.pool_id AND r.server_id = d.server_id
WHERE d.server_id IS NOT NULL
