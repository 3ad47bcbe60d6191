WITH p AS (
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
)
SELECT device_id, batch_id, sample, first_sync_epoch, expected_elapsed_rtc_sec, actual_elapsed_ntp_sec
FROM k
WHERE rn = 1 OR first_sync_epoch IS DISTINCT FROM pf OR expected_elapsed_rtc_sec IS DISTINCT FROM pe
   OR actual_elapsed_ntp_sec IS DISTINCT FROM pa
