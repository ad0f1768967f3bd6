"""Reference SQL (DuckDB dialect) for the jobs that run on the live runner."""

from tallystream.plans.signals_sql import CLASSIFIED_SIGNALS

# All columns but the time of processing.
PROFILE_LIVE_RUN = CLASSIFIED_SIGNALS + """
, p AS (
  SELECT profile, job_name, coalesce(batch_seconds, 60) * 1000 AS ms,
         list_filter(list_transform(string_split(input_topics, ','), lambda x: trim(x)), lambda x: x <> '') AS topics
  FROM job_profiles
)
SELECT profile, job_name, (epoch_us(kafka_ts) // (1000 * ms)) * ms AS batch_start_ms, count(*) AS n_rows,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_dropped,
       count(DISTINCT CASE WHEN reason IS NULL THEN json_extract_string(j, '$.data[1]') END) AS n_lines
FROM p JOIN classified c ON list_contains(p.topics, c.topic)
GROUP BY ALL
"""

GUEST_BURST_ALERTS = CLASSIFIED_SIGNALS + """
, guests AS (
  SELECT (epoch_us(kafka_ts) // 3600000000) * 3600000 AS batch_start_ms, json_extract_string(j, '$.data[2]') AS guid
  FROM parsed WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY' AND json_type(j, '$.data[2]') = 'VARCHAR'
)
SELECT batch_start_ms, guid, count(*) AS cnt, 'JobName=guest-burst-alerts, Metric=guestBurst, Count=' || guid || ',' || count(*) AS line
FROM guests GROUP BY 1, 2 HAVING count(*) >= 3
"""

GROUP_PROGRESS_COMMITS = """
WITH pos AS (
  SELECT topic, kafka_partition, arg_max(committed_offset, (committed_at, committed_offset)) AS position
  FROM offset_commits WHERE group_id = 'lodging-signal-counter-test' GROUP BY ALL
), unread AS (
  SELECT m.*, (epoch_us(kafka_ts) // 5000000) * 5000 AS batch_start_ms
  FROM signal_messages m LEFT JOIN pos p USING (topic, kafka_partition)
  WHERE topic IN ('lodging.signals', 'lodging.signals.replay') AND (position IS NULL OR kafka_offset >= position)
), b AS (SELECT batch_start_ms, topic, kafka_partition, max(kafka_offset) AS last, count(*) AS n_read FROM unread GROUP BY ALL)
SELECT 'lodging-signal-counter-test' AS group_id, batch_start_ms, topic, kafka_partition,
       1 + max(last) OVER (PARTITION BY topic, kafka_partition ORDER BY batch_start_ms) AS committed_offset, n_read
FROM b
"""
