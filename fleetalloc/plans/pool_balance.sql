-- Per pool pending demand against fleet capacity, use and headroom.
WITH backlog AS (
  SELECT DISTINCT pool_id, seq, task_id, cpu_required, memory_required, priority, deadline,
         'pending' AS status, arrived_at
  FROM task_records WHERE pool_id IS NOT NULL
), inv AS (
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
),
demand AS (
  SELECT pool_id, count(*) AS n_tasks, sum(cpu_required) AS cpu_demand, sum(memory_required) AS memory_demand
  FROM backlog GROUP BY pool_id
),
fleet AS (
  SELECT pool_id, count(*) AS n_servers, sum(cpu_capacity) AS cpu_capacity, sum(memory_capacity) AS memory_capacity,
         sum(cpu_used) AS cpu_used, sum(memory_used) AS memory_used, sum(cpu_free) AS cpu_free,
         sum(memory_free) AS memory_free, count(*) FILTER (WHERE cpu_free < 0 OR memory_free < 0) AS n_overcommitted
  FROM room GROUP BY pool_id
)
SELECT coalesce(d.pool_id, f.pool_id) AS pool_id,
       coalesce(n_tasks, 0)::BIGINT AS n_tasks, coalesce(cpu_demand, 0)::BIGINT AS cpu_demand,
       coalesce(memory_demand, 0)::BIGINT AS memory_demand, coalesce(n_servers, 0)::BIGINT AS n_servers,
       coalesce(cpu_capacity, 0)::BIGINT AS cpu_capacity, coalesce(memory_capacity, 0)::BIGINT AS memory_capacity,
       coalesce(cpu_used, 0)::BIGINT AS cpu_used, coalesce(memory_used, 0)::BIGINT AS memory_used,
       coalesce(cpu_free, 0)::BIGINT AS cpu_free, coalesce(memory_free, 0)::BIGINT AS memory_free,
       coalesce(n_overcommitted, 0)::BIGINT AS n_overcommitted
FROM demand d FULL OUTER JOIN fleet f ON d.pool_id = f.pool_id
