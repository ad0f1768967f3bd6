"""Reference SQL (DuckDB dialect) for the delivery jobs."""

from tallystream.plans.signals_sql import CLASSIFIED_SIGNALS

SINK_ROUTING = """
WITH p AS (SELECT *, coalesce(send_to_kafka, false) OR coalesce(save_to_store, false) AS http FROM job_profiles)
SELECT profile,
       CASE WHEN http THEN 'http' ELSE 'console' END AS route,
       CASE WHEN http THEN coalesce(collector_endpoint, '') || coalesce(queue_name, '') END AS url,
       CASE WHEN http THEN 'batch=' || lower(coalesce(batch_json, true)::VARCHAR) || '&rollup=' || coalesce(rollup, 'Hour')
            || '&persist=' || lower(coalesce(save_to_store, false)::VARCHAR)
            || '&stream=' || lower(coalesce(send_to_kafka, true)::VARCHAR) END AS params
FROM p
"""


def _batch_counts(topics: str, seconds: int) -> str:
    return f"""
, bc AS (
  SELECT (ts_us // {seconds * 1_000_000}) * {seconds * 1000} AS batch_start_ms, hotel, count(*) AS cnt
  FROM good WHERE topic IN ({topics}) GROUP BY ALL
)
"""


# Profile 'sandbox': topic lodging.signals, 5-second batches, arrays of up to 1000.
COLLECTOR_JSON_JOB = CLASSIFIED_SIGNALS + _batch_counts("'lodging.signals'", 5) + """
, recs AS (
  SELECT batch_start_ms, hotel,
         json_object('metric', 'messageCount', 'data', hotel || ',' || cnt, 'jobName', 'lodging-signal-counter',
                     'epochMs', batch_start_ms)::VARCHAR AS rec,
         ((row_number() OVER (PARTITION BY batch_start_ms ORDER BY hotel) - 1) // 1000)::INTEGER AS chunk
  FROM bc
)
SELECT batch_start_ms, chunk, 'http://collector.dev.example.invalid/signal.counts.json' AS url,
       'batch=true&rollup=Minute&persist=false&stream=true' AS params,
       '[' || string_agg(rec, ',' ORDER BY hotel) || ']' AS body
FROM recs GROUP BY ALL
"""

# Profile 'test': topics lodging.signals and lodging.signals.replay, 5-second batches.
COLLECTOR_CSV_JOB = CLASSIFIED_SIGNALS + _batch_counts("'lodging.signals', 'lodging.signals.replay'", 5) + """
SELECT batch_start_ms, hotel, 'http://collector.test.example.invalid/signal.counts.json' AS url,
       'batch=false&rollup=Minute&persist=true&stream=true' AS params,
       'lodging-signal-counter-test, messageCount, ' || hotel || ',' || cnt AS body
FROM bc
"""

# Profile 'console': topic lodging.signals.mobile, 60-second batches, arrays of up to 3.
CONSOLE_REPORT_JOB = CLASSIFIED_SIGNALS + _batch_counts("'lodging.signals.mobile'", 60) + """
, recs AS (
  SELECT batch_start_ms, hotel,
         json_object('metric', 'messageCount', 'data', hotel || ',' || cnt, 'jobName', 'lodging-signal-debug',
                     'epochMs', batch_start_ms)::VARCHAR AS rec,
         ((row_number() OVER (PARTITION BY batch_start_ms ORDER BY hotel) - 1) // 3)::INTEGER AS chunk
  FROM bc
), bodies AS (
  SELECT batch_start_ms, chunk, '[' || string_agg(rec, ',' ORDER BY hotel) || ']' AS body FROM recs GROUP BY ALL
)
SELECT batch_start_ms, chunk, 'result=' || length(body) || chr(10) || body AS frame FROM bodies
"""

# Profile 'prod': topics lodging.signals and lodging.signals.mobile, 1-second batches.
_PROD_LINES = CLASSIFIED_SIGNALS + _batch_counts("'lodging.signals', 'lodging.signals.mobile'", 1) + """
, lines AS (
  SELECT batch_start_ms, hotel, cnt,
         'JobName=lodging-signal-counter, Metric=messageCount, Count=' || hotel || ',' || cnt AS line FROM bc
)
"""

PUBLISH_TO_OUTPUT_TOPIC = _PROD_LINES + """
SELECT 'lodging.signal.counts' AS topic, NULL::BLOB AS key, encode(line) AS value FROM lines
"""

DELIVERY_REPORTS = _PROD_LINES + """
SELECT batch_start_ms, sum(cnt)::BIGINT AS n_input, count(*) AS n_sent, NULL::VARCHAR AS error FROM lines GROUP BY ALL
"""

PARTITION_ACTION_LINES = _PROD_LINES + "SELECT batch_start_ms, line FROM lines"

ROLLUP_ARCHIVE_JOB = _PROD_LINES + """
SELECT strftime(make_timestamp(batch_start_ms * 1000), '%Y%m%d%H%M') AS bucket, batch_start_ms, hotel,
       'messageCount' AS metric, hotel || ',' || cnt AS data, 'lodging-signal-counter' AS jobName,
       batch_start_ms AS epochMs
FROM lines
"""

RAW_SIGNAL_ARCHIVE = CLASSIFIED_SIGNALS + """
SELECT strftime(make_timestamp(ts_us), '%Y%m%d%H') AS bucket, topic, kafka_partition, kafka_offset,
       event_type, hotel, guid, time_ms
FROM good
"""

_MINUTE_COUNTS = CLASSIFIED_SIGNALS + """
, bc AS (SELECT (ts_us // 60000000) * 60000 AS batch_start_ms, hotel, count(*) AS cnt FROM good GROUP BY ALL)
"""

UPSERT_BATCH_COUNTS = _MINUTE_COUNTS + """
, mid AS (SELECT quantile_disc(batch_start_ms, 0.5) AS m FROM (SELECT DISTINCT batch_start_ms FROM bc))
SELECT batch_start_ms, hotel, cnt, (CASE WHEN batch_start_ms = (SELECT m FROM mid) THEN 2 ELSE 1 END)::INTEGER AS updates
FROM bc
"""

INCREMENTAL_DAILY_TOTALS = _MINUTE_COUNTS + """
SELECT (batch_start_ms // 86400000) * 86400000 AS day_start_ms, hotel, sum(cnt)::BIGINT AS cnt,
       max(batch_start_ms) AS last_batch_ms
FROM bc GROUP BY 1, 2
"""
