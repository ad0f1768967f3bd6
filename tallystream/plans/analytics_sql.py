"""Reference SQL (DuckDB dialect) for the analytical jobs that have an exact answer."""

from tallystream.plans.signals_sql import CLASSIFIED_SIGNALS

GUEST_SESSIONS = CLASSIFIED_SIGNALS + """
, e AS (SELECT guid, time_ms::BIGINT AS t, hotel FROM good
        WHERE guid IS NOT NULL AND regexp_full_match(time_ms, '[0-9]{13}')),
l AS (SELECT *, lag(t) OVER (PARTITION BY guid ORDER BY t) AS pt FROM e),
s AS (SELECT *, sum(CASE WHEN pt IS NULL OR t - pt >= 1800000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY guid ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM l)
SELECT guid, min(t) AS session_start_ms, max(t) + 1800000 AS session_end_ms, count(*) AS n_events,
       count(DISTINCT hotel) AS n_hotels
FROM s GROUP BY guid, sid
"""

RUNNING_HOTEL_TOTALS = CLASSIFIED_SIGNALS + """
, bc AS (SELECT (ts_us // 60000000) * 60000 AS batch_start_ms, hotel, count(*) AS batch_cnt FROM good GROUP BY ALL)
SELECT batch_start_ms, hotel, batch_cnt,
       sum(batch_cnt) OVER (PARTITION BY hotel ORDER BY batch_start_ms ROWS UNBOUNDED PRECEDING)::BIGINT AS total
FROM bc
"""

WATERMARKED_EVENT_COUNTS = CLASSIFIED_SIGNALS + """
, e AS (SELECT (ts_us // 60000000) * 60000 AS b, time_ms::BIGINT AS ev, hotel FROM good
        WHERE regexp_full_match(time_ms, '[0-9]{13}')),
pb AS (SELECT b, max(ev) AS m FROM e GROUP BY b),
wm AS (SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS wm FROM pb),
r AS (SELECT (ev // 3600000) * 3600000 AS ws, hotel,
             coalesce(wm.wm IS NOT NULL AND (ev // 3600000) * 3600000 + 3600000 <= wm.wm, false) AS dropped
      FROM e JOIN wm USING (b))
SELECT ws AS window_start_ms, hotel, count(*) FILTER (WHERE NOT dropped) AS cnt,
       count(*) FILTER (WHERE dropped) AS n_dropped
FROM r GROUP BY ALL HAVING count(*) FILTER (WHERE NOT dropped) >= 1
"""
