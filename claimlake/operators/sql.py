"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each statement reads the input tables as views named after them and returns the same
rows as the Spark job; tests compare the two.
"""

TOP_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bytes_downloaded DESC NULLS FIRST, created_at ASC NULLS FIRST,
                                media_id ASC NULLS FIRST, trace_id ASC NULLS FIRST) AS INTEGER) AS rank,
       media_id, trace_id, bytes_downloaded, created_at
FROM transfer_results WHERE status = 'completed'
ORDER BY rank LIMIT 100
"""

LENIENT_FILTER_SQL = """
SELECT media_id, trace_id, http_status, retry_count, status
FROM transfer_results
WHERE coalesce(CAST(http_status AS DOUBLE), 0) < 400
  AND coalesce(CAST(retry_count AS DOUBLE), 0) >= 1
  AND status = 'failed'
"""

OFFSETS_AT_TIME_SQL = """
WITH m AS (SELECT topic, "partition", "offset", "timestamp" FROM estimate_messages
           UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM project_messages)
SELECT topic, "partition",
       min(CASE WHEN "timestamp" >= TIMESTAMPTZ '2025-05-15 00:00:00+00' THEN "offset" END) AS first_offset_at,
       max("offset") + 1 AS latest_offset,
       coalesce(min(CASE WHEN "timestamp" >= TIMESTAMPTZ '2025-05-15 00:00:00+00' THEN "offset" END),
                max("offset") + 1) AS start_offset
FROM m GROUP BY topic, "partition"
"""

CONFIGURED_ROW_STEPS_SQL = """
SELECT event_id, assignment_id, "timestamp",
  CASE WHEN task_status = 'CANCELLED' THEN 'skipped'
       WHEN event_id IS NULL OR event_id = '' OR project_id IS NULL OR project_id = ''
            OR "timestamp" IS NULL OR "timestamp" = '' THEN 'failed'
       WHEN task_status NOT IN ('ASSIGNED', 'IN_PROGRESS', 'COMPLETED') THEN 'failed'
       WHEN task.assigned_to_user_id IS NOT NULL AND task.assigned_to_user_id < 10000 THEN 'failed'
       ELSE 'ok' END AS status,
  CASE WHEN task_status = 'CANCELLED' THEN NULL
       WHEN event_id IS NULL OR event_id = '' THEN 'missing event_id'
       WHEN project_id IS NULL OR project_id = '' THEN 'missing project_id'
       WHEN "timestamp" IS NULL OR "timestamp" = '' THEN 'missing timestamp'
       WHEN task_status NOT IN ('ASSIGNED', 'IN_PROGRESS', 'COMPLETED') THEN 'invalid task_status'
       WHEN task.assigned_to_user_id IS NOT NULL AND task.assigned_to_user_id < 10000 THEN 'assignee below minimum'
  END AS error,
  CASE WHEN task_status = 'CANCELLED' THEN NULL ELSE task.assigned_to_user_id END AS assignee,
  CASE WHEN task_status = 'CANCELLED' THEN NULL ELSE task.completed_at END AS completed_at,
  CASE WHEN task_status = 'CANCELLED' THEN NULL ELSE 'task_events' END AS source
FROM task_events
"""

PARTITION_LAG_SQL = """
WITH m AS (SELECT topic, "partition", "offset" FROM estimate_messages
           UNION ALL SELECT topic, "partition", "offset" FROM project_messages),
last AS (SELECT topic, "partition", max("offset") + 1 AS last_offset FROM m GROUP BY topic, "partition"),
commits AS (SELECT topic, consumer_group, "partition", arg_max("offset", (committed_at, "offset")) AS checkpoint
            FROM consumer_checkpoints GROUP BY topic, consumer_group, "partition"),
pairs AS (SELECT DISTINCT g.topic, g.consumer_group, l."partition"
          FROM (SELECT DISTINCT topic, consumer_group FROM consumer_checkpoints) g JOIN last l USING (topic)
          UNION SELECT topic, consumer_group, "partition" FROM commits)
SELECT p.topic, p.consumer_group, p."partition", l.last_offset, c.checkpoint,
       CASE WHEN l.last_offset IS NULL THEN 0 WHEN c.checkpoint IS NULL THEN NULL
            ELSE greatest(0, l.last_offset - c.checkpoint) END AS lag
FROM pairs p LEFT JOIN last l USING (topic, "partition")
LEFT JOIN commits c USING (topic, consumer_group, "partition")
"""

GROUP_LAG_SQL = """
WITH lags AS (""" + PARTITION_LAG_SQL + """)
SELECT consumer_group, topic,
       CASE WHEN count(*) FILTER (WHERE lag IS NULL) > 0 THEN NULL ELSE sum(lag) END AS total_lag,
       count(*) AS partitions, count(*) FILTER (WHERE lag IS NULL) AS unknown_partitions,
       max(lag) AS max_partition_lag
FROM lags GROUP BY consumer_group, topic
UNION ALL
SELECT consumer_group, NULL AS topic,
       CASE WHEN count(*) FILTER (WHERE lag IS NULL) > 0 THEN NULL ELSE sum(lag) END,
       count(*), count(*) FILTER (WHERE lag IS NULL), max(lag)
FROM lags GROUP BY consumer_group
"""

ORACLES = {
    "top_rows": TOP_ROWS_SQL,
    "lenient_filter": LENIENT_FILTER_SQL,
    "offsets_at_time": OFFSETS_AT_TIME_SQL,
    "configured_row_steps": CONFIGURED_ROW_STEPS_SQL,
}
