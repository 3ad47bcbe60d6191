-- newest 500 changed drift slots per device, stamped with their clock page time
WITH cp AS (
  SELECT DISTINCT * FROM poll_responses WHERE endpoint = 'ntp' AND ok
), ct AS (
  SELECT p.device_id, p.batch_id, p.polled_at, v.tz,
         regexp_extract(p.body, '<html>(.*?)<br', 1) AS txt,
         list_transform(list_filter(string_split_regex(p.body, '\r?\n'), lambda x: contains(x, '=')),
                        lambda x: {'k': trim(split_part(x, '=', 1)),
                                    'v': trim(regexp_replace(regexp_replace(regexp_extract(x, '^[^=]*=(.*)$', 1),
                                                                            '\s*(<br\s*/?>)?\s*$', ''), ',\s*$', ''))})
           AS entries
  FROM cp p LEFT JOIN devices v USING (device_id)
), cf AS (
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
  FROM ct
), cc AS (
  SELECT w.*,
         CASE WHEN w.page_wall IS NOT NULL THEN coalesce(
    (SELECT c FROM (SELECT timezone(w.tz, w.page_wall) + to_minutes(30 * k) AS c FROM range(-2, 3) r(k)) cand
     WHERE timezone(w.tz, c) = w.page_wall
     ORDER BY abs(epoch(c) - epoch(w.polled_at)), epoch(c) LIMIT 1), timezone(w.tz, w.page_wall)) END AS ts,
         CASE WHEN w.sync_wall IS NOT NULL THEN coalesce(
    (SELECT c FROM (SELECT timezone(w.tz, w.sync_wall) + to_minutes(30 * k) AS c FROM range(-2, 3) r(k)) cand
     WHERE timezone(w.tz, c) = w.sync_wall
     ORDER BY abs(epoch(c) - epoch(w.polled_at)), epoch(c) LIMIT 1), timezone(w.tz, w.sync_wall)) END AS last_sync_ts
  FROM cf w
), status AS (
  SELECT device_id, batch_id, ts FROM cc
  WHERE ts IS NOT NULL AND regexp_matches(coalesce(model, ''), '^(-?\d+)\s*\+\s*\(rtc elapsed\)\s*\*\s*\((-?\d+)\s*/\s*(-?\d+)\)$')
), p AS (
  SELECT DISTINCT * FROM poll_responses WHERE endpoint = 'ntp' AND ok AND body IS NOT NULL
), l AS (
  SELECT device_id, batch_id, string_split_regex(body, '\r?\n') AS lines,
         TRY_CAST(regexp_extract(body, 'First NTP sync epoch\s*=\s*(-?\d+)', 1) AS BIGINT) AS first_sync_epoch
  FROM p
), h AS (
  SELECT *, list_position(list_transform(lines, lambda x: starts_with(trim(x), '#,')), true) AS hdr FROM l
), u AS (
  SELECT device_id, batch_id, first_sync_epoch, trim(lines[i]) AS t
  FROM h, range(1, len(lines) + 1) r(i)
  WHERE hdr IS NOT NULL AND i > hdr
), s AS (
  SELECT device_id, batch_id, first_sync_epoch,
         TRY_CAST(regexp_extract(t, '^(-?\d+),(-?\d+),(-?\d+),<br />$', 1) AS INTEGER) AS sample,
         TRY_CAST(regexp_extract(t, '^(-?\d+),(-?\d+),(-?\d+),<br />$', 2) AS BIGINT) AS expected_elapsed_rtc_sec,
         TRY_CAST(regexp_extract(t, '^(-?\d+),(-?\d+),(-?\d+),<br />$', 3) AS BIGINT) AS actual_elapsed_ntp_sec
  FROM u WHERE regexp_matches(t, '^(-?\d+),(-?\d+),(-?\d+),<br />$')
), k AS (
  SELECT *,
         lag(first_sync_epoch) OVER w AS pf, lag(expected_elapsed_rtc_sec) OVER w AS pe,
         lag(actual_elapsed_ntp_sec) OVER w AS pa, row_number() OVER w AS rn
  FROM s
  WHERE sample IS NOT NULL AND expected_elapsed_rtc_sec <> 0 AND actual_elapsed_ntp_sec <> 0
  WINDOW w AS (PARTITION BY device_id, sample ORDER BY batch_id)
), kept AS (
SELECT device_id, batch_id, sample, first_sync_epoch, expected_elapsed_rtc_sec, actual_elapsed_ntp_sec
FROM k
WHERE rn = 1 OR first_sync_epoch IS DISTINCT FROM pf OR expected_elapsed_rtc_sec IS DISTINCT FROM pe
   OR actual_elapsed_ntp_sec IS DISTINCT FROM pa
), stamped AS (
  SELECT k.*, coalesce(s.ts, TIMESTAMPTZ '2026-10-01 00:00:00+00') AS ts
  FROM kept k LEFT JOIN status s ON s.device_id = k.device_id AND s.batch_id = k.batch_id
)
SELECT device_id, batch_id, sample, rank, ts, expected_elapsed_rtc_sec, actual_elapsed_ntp_sec FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY device_id ORDER BY batch_id DESC, sample DESC) AS INTEGER) AS rank
  FROM stamped) x
WHERE rank <= 500
