"""Reference SQL (DuckDB dialect) for the reports per hotel."""

from tallystream.plans.signals_sql import CLASSIFIED_SIGNALS

TRENDING_HOTELS = CLASSIFIED_SIGNALS + """
, d AS (SELECT (ts_us // 86400000000) * 86400000 AS day_start_ms, hotel, count(*) AS cnt FROM good GROUP BY ALL),
r AS (SELECT d.day_start_ms, d.hotel, d.cnt, coalesce(p.cnt, 0) AS prev_cnt, d.cnt - coalesce(p.cnt, 0) AS rise
      FROM d LEFT JOIN d p ON p.hotel = d.hotel AND p.day_start_ms = d.day_start_ms - 86400000
      WHERE d.day_start_ms > (SELECT min(day_start_ms) FROM d))
SELECT day_start_ms, row_number() OVER (PARTITION BY day_start_ms ORDER BY rise DESC, cnt DESC, hotel) AS rank,
       hotel, cnt, prev_cnt, rise
FROM r WHERE rise >= 1 QUALIFY rank <= 10
"""

HOTEL_BOOKING_FUNNEL = CLASSIFIED_SIGNALS + """
, e AS (SELECT hotel, guid, lower(event_type) AS step, time_ms::BIGINT AS t FROM good
        WHERE guid IS NOT NULL AND regexp_full_match(time_ms, '[0-9]{13}')),
v AS (SELECT hotel, guid, min(t) AS t FROM e WHERE step = 'hotel_view' GROUP BY ALL),
c AS (SELECT hotel, guid, min(e.t) AS t FROM e JOIN v USING (hotel, guid) WHERE step = 'rate_click' AND e.t >= v.t GROUP BY ALL),
b AS (SELECT DISTINCT hotel, guid FROM e JOIN c USING (hotel, guid) WHERE step = 'booking' AND e.t >= c.t)
SELECT v.hotel, count(*) AS n_viewed, count(c.guid) AS n_clicked, count(b.guid) AS n_booked
FROM v LEFT JOIN c USING (hotel, guid) LEFT JOIN b USING (hotel, guid) GROUP BY v.hotel
"""

RELATED_HOTELS = CLASSIFIED_SIGNALS + """
, v AS (SELECT DISTINCT hotel, guid FROM good WHERE guid IS NOT NULL),
n AS (
  SELECT a.hotel, b.hotel AS related_hotel, count(*) AS n_guests
  FROM v a JOIN v b ON a.guid = b.guid AND a.hotel <> b.hotel GROUP BY ALL HAVING count(*) >= 2
)
SELECT hotel, row_number() OVER (PARTITION BY hotel ORDER BY n_guests DESC, related_hotel)::INTEGER AS rank, related_hotel, n_guests
FROM n QUALIFY rank <= 5
"""

UNBOOKED_RATE_CLICKS = CLASSIFIED_SIGNALS + """
, e AS (SELECT hotel, guid, translate(event_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS step, time_ms::BIGINT AS t
        FROM good WHERE guid IS NOT NULL AND regexp_full_match(time_ms, '[0-9]{13}'))
SELECT DISTINCT guid, hotel, t AS click_ms FROM e c
WHERE step = 'rate_click' AND t + 86400000 <= (SELECT max(t) FROM e)
  AND NOT EXISTS (SELECT 1 FROM e b WHERE b.step = 'booking' AND b.guid = c.guid AND b.t >= c.t AND b.t < c.t + 86400000)
"""
