-- Latest logged decision per pool and task id.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pool_id, task_id ORDER BY seq DESC) AS rn,
         min(seq) OVER (PARTITION BY pool_id, task_id) AS first_seq,
         max(seq) OVER (PARTITION BY pool_id, task_id) AS last_seq,
         count(*) OVER (PARTITION BY pool_id, task_id) AS n_decisions
  FROM decisions
)
SELECT pool_id, task_id, server_id, first_seq, last_seq, n_decisions FROM ranked WHERE rn = 1
