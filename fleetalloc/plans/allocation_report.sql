-- One audit row per logged decision with result and message texts.
SELECT pool_id, seq, task_id, server_id,
       coalesce(server_id, 'No Server Available') AS result,
       CASE WHEN server_id IS NOT NULL THEN 'Task ' || task_id || ' -> Server ' || server_id
            ELSE 'Task ' || task_id || ' -> No server available' END AS message
FROM decisions
