-- Per pool its share of the backlog, its servers, and its share of all fit tests.
WITH tasks AS (
  SELECT pool_id, count(DISTINCT seq) AS n_tasks FROM task_records WHERE pool_id IS NOT NULL GROUP BY pool_id
), servers AS (
  SELECT pool_id, count(DISTINCT server_id) AS n_servers FROM server_inventory GROUP BY pool_id
), pools AS (
  SELECT tasks.pool_id, n_tasks, coalesce(n_servers, 0) AS n_servers, n_tasks * coalesce(n_servers, 0) AS pass_length
  FROM tasks LEFT JOIN servers ON servers.pool_id = tasks.pool_id
)
SELECT pool_id, n_tasks, n_tasks / sum(n_tasks) OVER () AS backlog_share, n_servers, pass_length,
       coalesce(pass_length / nullif(sum(pass_length) OVER (), 0), 0)::DOUBLE AS pass_share
FROM pools
