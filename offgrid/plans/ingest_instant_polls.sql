WITH p AS (
  SELECT DISTINCT * FROM poll_responses WHERE endpoint = 'powermeter'
), t AS (
  SELECT p.*, v.tz, regexp_extract(p.body, '<html>(.*?)<br', 1) AS txt,
         list_transform(list_filter(string_split_regex(p.body, '\r?\n'), lambda x: regexp_matches(trim(x), '^[^,]*,([A-Za-z]+),(-?\d+),[^,]*,<br />$')),
                        lambda x: {'k': regexp_extract(trim(x), '^[^,]*,([A-Za-z]+),(-?\d+),[^,]*,<br />$', 1), 'v': regexp_extract(trim(x), '^[^,]*,([A-Za-z]+),(-?\d+),[^,]*,<br />$', 2)})
           AS entries
  FROM p LEFT JOIN devices v USING (device_id)
), tw AS (
  SELECT *, CASE WHEN tz IS NOT NULL AND ok THEN CASE WHEN regexp_matches(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)') THEN try_strptime(regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 3) || '-' || regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 1) || '-' || regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 2) || ' ' || regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 4) || ':' || regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 5) || ':' || regexp_extract(txt, '^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)', 6), '%Y-%m-%d %H:%M:%S') END END AS wall FROM t
), -- page time: wall clock in the device zone; of the instants showing that wall clock the one nearest
-- polled_at (earlier on a tie); a wall clock skipped by a forward change reads with the earlier offset
pt AS (
  SELECT w.*, coalesce(
    (SELECT c FROM (SELECT w.c0 + to_minutes(30 * k) AS c FROM range(-2, 3) r(k)) cand
     WHERE timezone(w.tz, c) = w.wall
     ORDER BY abs(epoch(c) - epoch(w.polled_at)), epoch(c) LIMIT 1), w.c0) AS page_ts
  FROM (SELECT *, timezone(tz, wall) AS c0 FROM tw) w
), parsed AS (
  SELECT device_id, batch_id, ok, polled_at, page_ts,
         TRY_CAST(list_extract(list_filter(entries, lambda e: e.k = 'SystemVoltage'), 1).v AS INTEGER) AS system_mv,
         TRY_CAST(list_extract(list_filter(entries, lambda e: e.k = 'BatteryRate'), 1).v AS INTEGER) AS battery_ma,
         TRY_CAST(list_extract(list_filter(entries, lambda e: e.k = 'BatteryNetCharge'), 1).v AS BIGINT) AS net_mah,
         TRY_CAST(list_extract(list_filter(entries, lambda e: e.k = 'SolarStatus'), 1).v AS INTEGER) AS solar_mv,
         TRY_CAST(list_extract(list_filter(entries, lambda e: e.k = 'SolarSupply'), 1).v AS INTEGER) AS solar_ma,
         TRY_CAST(list_extract(list_filter(entries, lambda e: e.k = 'EstFullCapacity'), 1).v AS INTEGER) AS est_capacity_mah,
         TRY_CAST(list_extract(list_filter(entries, lambda e: e.k = 'EstAvailCapacity'), 1).v AS INTEGER) AS est_available_mah
  FROM pt
), good AS (
  SELECT device_id, CASE WHEN ok THEN page_ts ELSE polled_at END AS ts,
         CASE WHEN ok THEN system_mv END AS system_mv, CASE WHEN ok THEN battery_ma END AS battery_ma,
         CASE WHEN ok THEN net_mah END AS net_mah, CASE WHEN ok THEN solar_mv END AS solar_mv,
         CASE WHEN ok THEN solar_ma END AS solar_ma, CASE WHEN ok THEN est_capacity_mah END AS est_capacity_mah,
         CASE WHEN ok THEN est_available_mah END AS est_available_mah, NOT ok AS is_outage, batch_id
  FROM parsed
  WHERE NOT ok OR (page_ts IS NOT NULL AND system_mv IS NOT NULL AND battery_ma IS NOT NULL AND net_mah IS NOT NULL AND solar_mv IS NOT NULL AND solar_ma IS NOT NULL AND est_capacity_mah IS NOT NULL AND est_available_mah IS NOT NULL)
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, ts ORDER BY batch_id) AS rn FROM good) x
WHERE rn = 1
