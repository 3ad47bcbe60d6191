-- clock-status pages: labelled values, the page time and the last sync request time both read as
-- wall clock in the device zone (nearest instant to polled_at); zero epochs other than served count are NULL
WITH p AS (
  SELECT DISTINCT * FROM poll_responses WHERE endpoint = 'ntp' AND ok
), t AS (
  SELECT p.device_id, p.batch_id, p.polled_at, v.tz,
         regexp_extract(p.body, '<html>(.*?)<br', 1) AS txt,
         list_transform(list_filter(string_split_regex(p.body, '\r?\n'), lambda x: contains(x, '=')),
                        lambda x: {'k': trim(split_part(x, '=', 1)),
                                    'v': trim(regexp_replace(regexp_replace(regexp_extract(x, '^[^=]*=(.*)$', 1),
                                                                            '\s*(<br\s*/?>)?\s*$', ''), ',\s*$', ''))})
           AS entries
  FROM p LEFT JOIN devices v USING (device_id)
), f AS (
  SELECT device_id, batch_id, polled_at, tz,
         CASE WHEN tz IS NOT NULL THEN CASE WHEN regexp_matches(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)') THEN try_strptime(regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 3) || '-' || regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 1) || '-' || regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 2) || ' ' || regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 4) || ':' || regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 5) || ':' || regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 6), '%Y-%m-%d %H:%M:%S') END END AS page_wall,
         CASE WHEN tz IS NOT NULL THEN CASE WHEN regexp_matches(list_extract(list_filter(entries, lambda e: starts_with(e.k, 'Local time of last outgoing NTP sync request')), 1).v, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)') THEN try_strptime(regexp_extract(list_extract(list_filter(entries, lambda e: starts_with(e.k, 'Local time of last outgoing NTP sync request')), 1).v, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 3) || '-' || regexp_extract(list_extract(list_filter(entries, lambda e: starts_with(e.k, 'Local time of last outgoing NTP sync request')), 1).v, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 1) || '-' || regexp_extract(list_extract(list_filter(entries, lambda e: starts_with(e.k, 'Local time of last outgoing NTP sync request')), 1).v, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 2) || ' ' || regexp_extract(list_extract(list_filter(entries, lambda e: starts_with(e.k, 'Local time of last outgoing NTP sync request')), 1).v, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 4) || ':' || regexp_extract(list_extract(list_filter(entries, lambda e: starts_with(e.k, 'Local time of last outgoing NTP sync request')), 1).v, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 5) || ':' || regexp_extract(list_extract(list_filter(entries, lambda e: starts_with(e.k, 'Local time of last outgoing NTP sync request')), 1).v, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 6), '%Y-%m-%d %H:%M:%S') END END AS sync_wall,
         TRY_CAST(list_extract(list_filter(entries, lambda e: starts_with(e.k, 'First NTP sync epoch')), 1).v AS BIGINT) AS first_sync_epoch,
         TRY_CAST(list_extract(list_filter(entries, lambda e: starts_with(e.k, 'Unix Epoch calculated')), 1).v AS BIGINT) AS last_sync_epoch,
         list_extract(list_filter(entries, lambda e: starts_with(e.k, 'Last outgoing NTP sync response sent to IP')), 1).v AS last_client_ip,
         TRY_CAST(list_extract(list_filter(entries, lambda e: starts_with(e.k, 'Last outgoing NTP sync response sent epoch value')), 1).v AS BIGINT) AS served_epoch,
         TRY_CAST(list_extract(list_filter(entries, lambda e: starts_with(e.k, 'Number of NTP requests served')), 1).v AS BIGINT) AS served_count,
         list_extract(list_filter(entries, lambda e: starts_with(e.k, 'Adjustments to RTC')), 1).v AS model,
         TRY_CAST(list_extract(list_filter(entries, lambda e: starts_with(e.k, 'Current drift adjustment to outgoing NTP response')), 1).v AS BIGINT) AS current_est_drift
  FROM t
), c AS (
  SELECT w.*,
         CASE WHEN w.page_wall IS NOT NULL THEN coalesce(
    (SELECT c FROM (SELECT timezone(w.tz, w.page_wall) + to_minutes(30 * k) AS c FROM range(-2, 3) r(k)) cand
     WHERE timezone(w.tz, c) = w.page_wall
     ORDER BY abs(epoch(c) - epoch(w.polled_at)), epoch(c) LIMIT 1), timezone(w.tz, w.page_wall)) END AS ts,
         CASE WHEN w.sync_wall IS NOT NULL THEN coalesce(
    (SELECT c FROM (SELECT timezone(w.tz, w.sync_wall) + to_minutes(30 * k) AS c FROM range(-2, 3) r(k)) cand
     WHERE timezone(w.tz, c) = w.sync_wall
     ORDER BY abs(epoch(c) - epoch(w.polled_at)), epoch(c) LIMIT 1), timezone(w.tz, w.sync_wall)) END AS last_sync_ts
  FROM f w
)
SELECT device_id, batch_id, ts,
       CASE WHEN first_sync_epoch <> 0 THEN first_sync_epoch END AS first_sync_epoch,
       last_sync_ts,
       CASE WHEN last_sync_epoch <> 0 THEN last_sync_epoch END AS last_sync_epoch,
       last_client_ip,
       CASE WHEN served_epoch <> 0 THEN to_timestamp(served_epoch) END AS last_served_ts,
       served_count,
       TRY_CAST(regexp_extract(model, '^(-?\d+)\s*\+\s*\(rtc elapsed\)\s*\*\s*\((-?\d+)\s*/\s*(-?\d+)\)$', 1) AS BIGINT) AS drift_b,
       TRY_CAST(regexp_extract(model, '^(-?\d+)\s*\+\s*\(rtc elapsed\)\s*\*\s*\((-?\d+)\s*/\s*(-?\d+)\)$', 2) AS BIGINT) AS drift_m_numerator,
       TRY_CAST(regexp_extract(model, '^(-?\d+)\s*\+\s*\(rtc elapsed\)\s*\*\s*\((-?\d+)\s*/\s*(-?\d+)\)$', 3) AS BIGINT) AS drift_m_denominator,
       current_est_drift
FROM c
WHERE ts IS NOT NULL AND regexp_matches(coalesce(model, ''), '^(-?\d+)\s*\+\s*\(rtc elapsed\)\s*\*\s*\((-?\d+)\s*/\s*(-?\d+)\)$')
  AND TRY_CAST(regexp_extract(model, '^(-?\d+)\s*\+\s*\(rtc elapsed\)\s*\*\s*\((-?\d+)\s*/\s*(-?\d+)\)$', 1) AS BIGINT) IS NOT NULL
  AND TRY_CAST(regexp_extract(model, '^(-?\d+)\s*\+\s*\(rtc elapsed\)\s*\*\s*\((-?\d+)\s*/\s*(-?\d+)\)$', 2) AS BIGINT) IS NOT NULL
  AND TRY_CAST(regexp_extract(model, '^(-?\d+)\s*\+\s*\(rtc elapsed\)\s*\*\s*\((-?\d+)\s*/\s*(-?\d+)\)$', 3) AS BIGINT) IS NOT NULL
