WITH p AS (
  SELECT DISTINCT * FROM poll_responses WHERE endpoint = 'memory' AND ok
), t AS (
  SELECT p.*, v.tz,
         TRY_CAST(regexp_extract(p.body, 'free memory=[^\n]*\n[ \t]*(-?\d+)[ \t]*\r?\n', 1) AS INTEGER) AS free_memory,
         regexp_extract(p.body, '<html>(.*?)<br', 1) AS txt
  FROM p LEFT JOIN devices v USING (device_id)
), tw AS (
  SELECT *, CASE WHEN tz IS NOT NULL THEN CASE WHEN regexp_matches(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)') THEN try_strptime(regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 3) || '-' || regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 1) || '-' || regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 2) || ' ' || regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 4) || ':' || regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 5) || ':' || regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 6), '%Y-%m-%d %H:%M:%S') END END AS wall FROM t
), -- page time: wall clock in the device zone; of the instants showing that wall clock the one nearest
-- polled_at (earlier on a tie); a wall clock skipped by a forward change reads with the earlier offset
pt AS (
  SELECT w.*, coalesce(
    (SELECT c FROM (SELECT w.c0 + to_minutes(30 * k) AS c FROM range(-2, 3) r(k)) cand
     WHERE timezone(w.tz, c) = w.wall
     ORDER BY abs(epoch(c) - epoch(w.polled_at)), epoch(c) LIMIT 1), w.c0) AS page_ts
  FROM (SELECT *, timezone(tz, wall) AS c0 FROM tw) w
)
SELECT device_id, ts, free_memory, batch_id FROM (
  SELECT device_id, coalesce(page_ts, polled_at) AS ts, free_memory, batch_id,
         row_number() OVER (PARTITION BY device_id, coalesce(page_ts, polled_at) ORDER BY batch_id) AS rn
  FROM pt WHERE free_memory IS NOT NULL) x
WHERE rn = 1
