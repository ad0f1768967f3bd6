"""Reference SQL (DuckDB dialect) for the record-identity and position jobs."""

from tallystream.plans.signals_sql import CLASSIFIED_SIGNALS

DEDUP_REDELIVERED_MESSAGES = """
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM signal_messages
"""

DEDUPED_BATCH_COUNTS = CLASSIFIED_SIGNALS + """
, once AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, ts_us, hotel FROM good)
SELECT (ts_us // 60000000) * 60000 AS batch_start_ms, hotel, count(*) AS cnt FROM once GROUP BY ALL
"""

RETRIED_PAYLOAD_DUPLICATES = """
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, msg_key, msg_value
           FROM signal_messages),
l AS (SELECT *, lag(kafka_offset) OVER w AS prev_offset, lag(msg_key) OVER w AS pk, lag(msg_value) OVER w AS pv
      FROM d WINDOW w AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset))
SELECT topic, kafka_partition, kafka_offset, prev_offset FROM l
WHERE msg_value IS NOT NULL AND prev_offset IS NOT NULL AND msg_value = pv AND msg_key IS NOT DISTINCT FROM pk
"""

OFFSET_GAP_REPORT = """
SELECT topic, kafka_partition, count(*) AS n_rows, count(DISTINCT kafka_offset) AS n_records,
       min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS n_missing,
       count(*) - count(DISTINCT kafka_offset) AS n_redelivered,
       min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts
FROM signal_messages GROUP BY ALL
"""

_LATEST = """
WITH c AS (SELECT DISTINCT * FROM offset_commits),
r AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, kafka_partition
                                   ORDER BY committed_at DESC, committed_offset DESC) AS rn,
             count(*) OVER (PARTITION BY group_id, topic, kafka_partition) AS n_commits,
             max(committed_offset) OVER (PARTITION BY group_id, topic, kafka_partition) AS max_offset
      FROM c),
latest AS (SELECT group_id, topic, kafka_partition, committed_offset, committed_at, n_commits,
                  max_offset > committed_offset AS is_reset FROM r WHERE rn = 1)
"""

LATEST_COMMITTED_OFFSETS = _LATEST + "SELECT * FROM latest"

CONSUMER_LAG = _LATEST + """
, offs AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM signal_messages),
ends AS (SELECT topic, kafka_partition, max(kafka_offset) + 1 AS log_end_offset FROM offs GROUP BY ALL)
SELECT l.group_id, l.topic, l.kafka_partition, l.committed_offset, e.log_end_offset,
       e.log_end_offset - l.committed_offset AS lag,
       (SELECT count(*) FROM offs o WHERE o.topic = l.topic AND o.kafka_partition = l.kafka_partition
          AND o.kafka_offset >= l.committed_offset) AS pending
FROM latest l LEFT JOIN ends e USING (topic, kafka_partition)
"""

# Group 'lodging-signal-counter-test' and profile 'test': topics lodging.signals and
# lodging.signals.replay, 5-second batches, job name lodging-signal-counter-test.
HOTEL_SIGNAL_COUNTS_RESUME = CLASSIFIED_SIGNALS + """
, pos AS (
  SELECT topic, kafka_partition, arg_max(committed_offset, (committed_at, committed_offset)) AS position
  FROM offset_commits WHERE group_id = 'lodging-signal-counter-test' GROUP BY ALL
), unread AS (
  SELECT g.* FROM good g LEFT JOIN pos p USING (topic, kafka_partition)
  WHERE g.topic IN ('lodging.signals', 'lodging.signals.replay')
    AND (p.position IS NULL OR g.kafka_offset >= p.position)
)
SELECT (ts_us // 5000000) * 5000 AS batch_start_ms, hotel, count(*) AS cnt,
       'JobName=lodging-signal-counter-test, Metric=messageCount, Count=' || hotel || ',' || count(*) AS line
FROM unread GROUP BY 1, 2
"""

PARTITION_SKEW_REPORT = """
WITH p AS (SELECT topic, kafka_partition, (epoch_us(kafka_ts) // 3600000000) * 3600000 AS hour_start_ms, count(*) AS n_rows
           FROM signal_messages GROUP BY ALL)
SELECT topic, kafka_partition, hour_start_ms, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY topic, hour_start_ms) AS share
FROM p
"""
