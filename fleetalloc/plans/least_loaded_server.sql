-- Per pool the server with the least CPU in use, ties to the lowest server_seq.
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
SELECT pool_id, server_id, server_seq, cpu_used FROM (
  SELECT *, row_number() OVER (PARTITION BY pool_id ORDER BY cpu_used, server_seq) AS rn FROM room
) WHERE rn = 1
