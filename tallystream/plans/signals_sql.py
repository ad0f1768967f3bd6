"""Reference SQL (DuckDB dialect) for the signal jobs, used to test them.

Each constant states what one job returns, over the tables registered as
views under their own names.  ``GOOD_SIGNALS`` classifies every record the way
the payload decoder does: UTF-8 check, strict JSON, a ``data`` array and a
JSON string at the key position.
"""

CLASSIFIED_SIGNALS = """
WITH txt AS (
  SELECT *, try(decode(msg_value)) AS t FROM signal_messages
), parsed AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN t::JSON END AS j FROM txt
), classified AS (
  SELECT *,
    CASE WHEN msg_value IS NULL THEN 'null_value'
         WHEN t IS NULL THEN 'invalid_utf8'
         WHEN j IS NULL THEN 'not_json'
         WHEN json_type(j) <> 'OBJECT' OR coalesce(json_type(j, '$.data'), '') <> 'ARRAY' THEN 'no_data_array'
         WHEN json_array_length(j, '$.data') < 2 THEN 'too_short'
         WHEN json_type(j, '$.data[1]') <> 'VARCHAR' THEN 'not_a_string'
    END AS reason
  FROM parsed
), good AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts,
    CASE WHEN json_type(j, '$.data[0]') = 'VARCHAR' THEN json_extract_string(j, '$.data[0]') END AS event_type,
    json_extract_string(j, '$.data[1]') AS hotel,
    CASE WHEN json_type(j, '$.data[2]') = 'VARCHAR' THEN json_extract_string(j, '$.data[2]') END AS guid,
    CASE WHEN json_type(j, '$.data[3]') = 'VARCHAR' THEN json_extract_string(j, '$.data[3]') END AS time_ms,
    epoch_us(kafka_ts) AS ts_us
  FROM classified WHERE reason IS NULL
)
"""

COUNT_BY_HOTEL = CLASSIFIED_SIGNALS + "SELECT hotel, count(*) AS cnt FROM good GROUP BY hotel"

PER_BATCH_HOTEL_COUNTS = CLASSIFIED_SIGNALS + """
SELECT (ts_us // 60000000) * 60000 AS batch_start_ms, hotel, count(*) AS cnt FROM good GROUP BY ALL
"""

DECODE_SIGNALS = CLASSIFIED_SIGNALS + """
SELECT topic, kafka_partition, kafka_offset, event_type, hotel, guid, time_ms FROM good
"""

EXTRACT_HOTEL_NAME = CLASSIFIED_SIGNALS + """
SELECT topic, kafka_partition, kafka_offset, hotel AS key FROM good
"""

QUARANTINE_BAD_SIGNALS = CLASSIFIED_SIGNALS + """
SELECT topic, kafka_partition, kafka_offset, kafka_ts, msg_value, reason FROM classified WHERE reason IS NOT NULL
"""

BAD_PAYLOAD_COUNTS_PER_BATCH = CLASSIFIED_SIGNALS + """
SELECT (epoch_us(kafka_ts) // 60000000) * 60000 AS batch_start_ms, reason, count(*) AS n
FROM classified WHERE reason IS NOT NULL GROUP BY ALL
"""

BATCH_TAP_COUNTS = CLASSIFIED_SIGNALS + """
SELECT (epoch_us(kafka_ts) // 60000000) * 60000 AS batch_start_ms, count(*) AS n_rows,
       count(*) FILTER (WHERE reason IS NULL) AS n_good,
       count(DISTINCT CASE WHEN reason IS NULL THEN json_extract_string(j, '$.data[1]') END) AS n_keys
FROM classified GROUP BY ALL
"""

# Profile 'prod': topics lodging.signals and lodging.signals.mobile, 1-second
# batches, job name lodging-signal-counter.
PROD_COUNTS = """
, prod AS (
  SELECT (ts_us // 1000000) * 1000 AS batch_start_ms, hotel, count(*) AS cnt
  FROM good WHERE topic IN ('lodging.signals', 'lodging.signals.mobile') GROUP BY ALL
)
"""

HOTEL_SIGNAL_COUNTS = CLASSIFIED_SIGNALS + PROD_COUNTS + """
SELECT batch_start_ms, hotel, cnt,
       'JobName=lodging-signal-counter, Metric=messageCount, Count=' || hotel || ',' || cnt AS line
FROM prod
"""

METRIC_RECORDS = CLASSIFIED_SIGNALS + PROD_COUNTS + """
SELECT 'messageCount' AS metric, hotel || ',' || cnt AS data, 'lodging-signal-counter' AS jobName,
       batch_start_ms AS epochMs FROM prod
"""

KEY_COUNT_TEXT = CLASSIFIED_SIGNALS + PROD_COUNTS + """
SELECT batch_start_ms, hotel, hotel || ',' || cnt AS data FROM prod
"""

METRIC_TEXT_LINES = CLASSIFIED_SIGNALS + PROD_COUNTS + """
SELECT batch_start_ms AS epochMs,
       'JobName=lodging-signal-counter, Metric=messageCount, Count=' || hotel || ',' || cnt AS line FROM prod
"""

METRIC_CSV_LINES = CLASSIFIED_SIGNALS + PROD_COUNTS + """
SELECT batch_start_ms AS epochMs, 'lodging-signal-counter, messageCount, ' || hotel || ',' || cnt AS line FROM prod
"""

DEFAULT_RENDERINGS = CLASSIFIED_SIGNALS + PROD_COUNTS + """
SELECT batch_start_ms AS epochMs, batch_start_ms::VARCHAR AS csv, 'epochMs=' || batch_start_ms AS line FROM prod
"""

CONSOLE_FRAMES = CLASSIFIED_SIGNALS + PROD_COUNTS + """
SELECT batch_start_ms AS epochMs,
       'result=' || length(l) || chr(10) || l AS frame
FROM (SELECT batch_start_ms, 'lodging-signal-counter, messageCount, ' || hotel || ',' || cnt AS l FROM prod)
"""

DAILY_HOTEL_COUNTS = CLASSIFIED_SIGNALS + """
SELECT (ts_us // 86400000000) * 86400000 AS day_start_ms, hotel, count(*) AS cnt,
       'JobName=lodging-signal-counter, Metric=messageCount, Count=' || hotel || ',' || count(*) AS line
FROM good WHERE topic IN ('lodging.signals', 'lodging.signals.mobile') GROUP BY 1, 2
"""

HOTEL_COUNTS_BY_EVENT_TYPE = CLASSIFIED_SIGNALS + """
SELECT (ts_us // 60000000) * 60000 AS batch_start_ms, event_type, hotel, count(*) AS cnt FROM good GROUP BY ALL
"""

SLIDING_HOTEL_COUNTS = CLASSIFIED_SIGNALS + """
SELECT ((ts_us // 10000000) - i) * 10000 AS window_start_ms, hotel, count(*) AS cnt
FROM good, range(6) r(i) GROUP BY ALL
"""

EVENT_TIME_HOTEL_COUNTS = CLASSIFIED_SIGNALS + """
SELECT (time_ms::BIGINT // 3600000) * 3600000 AS window_start_ms, hotel, count(*) AS cnt
FROM good WHERE regexp_full_match(time_ms, '[0-9]{13}') GROUP BY ALL
"""

GUEST_SIGNAL_COUNTS = CLASSIFIED_SIGNALS + """
SELECT (ts_us // 86400000000) * 86400000 AS day_start_ms, guid, count(*) AS cnt, count(DISTINCT hotel) AS n_hotels
FROM good WHERE guid IS NOT NULL GROUP BY ALL
"""

DISTINCT_GUESTS_PER_HOTEL_DAY = CLASSIFIED_SIGNALS + """
SELECT (ts_us // 86400000000) * 86400000 AS day_start_ms, hotel, count(*) AS cnt, count(DISTINCT guid) AS n_guests
FROM good GROUP BY ALL
"""

LATE_SIGNAL_REPORT = CLASSIFIED_SIGNALS + """
, timed AS (
  SELECT topic, (ts_us // 3600000000) * 3600000 AS hour_start_ms,
         CASE WHEN regexp_full_match(time_ms, '[0-9]{13}') THEN (ts_us // 1000) - time_ms::BIGINT END AS lag
  , regexp_full_match(coalesce(time_ms, ''), '[0-9]{13}') AS has_time
  FROM good
)
SELECT topic, hour_start_ms, count(*) AS n_good, count(*) FILTER (WHERE NOT has_time) AS n_no_time,
       count(*) FILTER (WHERE lag > 600000) AS n_late, max(lag) AS max_lag_ms
FROM timed GROUP BY ALL
"""

EVENT_TYPE_COUNTS = """
WITH txt AS (SELECT *, try(decode(msg_value)) AS t FROM signal_messages),
parsed AS (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN t::JSON END AS j FROM txt),
k AS (
  SELECT (epoch_us(kafka_ts) // 60000000) * 60000 AS batch_start_ms, json_extract_string(j, '$.data[0]') AS event_type
  FROM parsed
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY' AND json_type(j, '$.data[0]') = 'VARCHAR'
)
SELECT batch_start_ms, event_type, count(*) AS cnt,
       'JobName=event-type-counter, Metric=eventTypeCount, Count=' || event_type || ',' || count(*) AS line
FROM k GROUP BY 1, 2
"""

READ_SIGNAL_TOPICS = """
SELECT * FROM signal_messages WHERE topic IN ('lodging.signals', 'lodging.signals.mobile')
"""

UNION_TOPICS = """
SELECT * FROM signal_messages WHERE topic = 'lodging.signals'
UNION ALL
SELECT * FROM signal_messages WHERE topic = 'lodging.signals.mobile'
"""

MESSAGE_VALUES = "SELECT msg_value AS value FROM signal_messages"

REBALANCE_MESSAGES = "SELECT * FROM signal_messages"

HOTEL_TOPIC_MIX = CLASSIFIED_SIGNALS + """
, c AS (SELECT (ts_us // 86400000000) * 86400000 AS day_start_ms, hotel, topic, count(*) AS cnt FROM good GROUP BY ALL)
SELECT day_start_ms, hotel, topic, cnt, cnt / sum(cnt) OVER (PARTITION BY day_start_ms, hotel) AS share FROM c
"""

METRIC_JSON_RECORDS = CLASSIFIED_SIGNALS + PROD_COUNTS + """
SELECT batch_start_ms AS epochMs,
       json_object('metric', 'messageCount', 'data', hotel || ',' || cnt, 'jobName', 'lodging-signal-counter',
                   'epochMs', batch_start_ms)::VARCHAR AS body
FROM prod
"""

JSON_ARRAY_BATCHES = CLASSIFIED_SIGNALS + PROD_COUNTS + """
, recs AS (
  SELECT batch_start_ms AS epochMs, hotel,
         json_object('metric', 'messageCount', 'data', hotel || ',' || cnt, 'jobName', 'lodging-signal-counter',
                     'epochMs', batch_start_ms)::VARCHAR AS rec,
         ((row_number() OVER (PARTITION BY batch_start_ms ORDER BY hotel) - 1) // 1000)::INTEGER AS chunk
  FROM prod
)
SELECT epochMs, chunk, count(*)::INTEGER AS n_records, '[' || string_agg(rec, ',' ORDER BY hotel) || ']' AS body
FROM recs GROUP BY ALL
"""
