WITH p AS (
  SELECT DISTINCT * FROM poll_responses WHERE endpoint = 'powerhistory' AND ok AND body IS NOT NULL
), l AS (
  SELECT device_id, batch_id,
         list_filter(list_slice(string_split_regex(body, '\r?\n'), 3, 1000000),
                     lambda x: trim(x) <> '' AND trim(x) <> '</html>') AS lines
  FROM p
), u AS (
  SELECT device_id, batch_id, CAST(i AS INTEGER) AS line_no, trim(lines[i]) AS t
  FROM l, range(1, len(lines) + 1) r(i)
), v AS (
  SELECT device_id, batch_id, line_no,
         TRY_CAST(regexp_extract(t, '^(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),<br />$', 1) AS BIGINT) AS epoch,
         TRY_CAST(regexp_extract(t, '^(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),<br />$', 2) AS INTEGER) AS battery_ma,
         TRY_CAST(regexp_extract(t, '^(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),<br />$', 3) AS INTEGER) AS system_mv,
         TRY_CAST(regexp_extract(t, '^(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),<br />$', 4) AS INTEGER) AS solar_ma,
         TRY_CAST(regexp_extract(t, '^(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),<br />$', 5) AS INTEGER) AS solar_mv,
         regexp_matches(t, '^(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),<br />$') AS shaped
  FROM u
), c AS (
  SELECT device_id, to_timestamp(epoch) AS ts, battery_ma, system_mv, solar_ma, solar_mv, batch_id, line_no
  FROM v
  WHERE shaped AND epoch IS NOT NULL AND battery_ma IS NOT NULL AND system_mv IS NOT NULL
    AND solar_ma IS NOT NULL AND solar_mv IS NOT NULL AND epoch <> 0
), f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, ts ORDER BY batch_id, line_no) AS rn FROM c) x
  WHERE rn = 1
)
SELECT f.device_id, f.ts, f.battery_ma, f.system_mv, f.solar_ma, f.solar_mv, f.batch_id, f.line_no
FROM f
WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.device_id = f.device_id AND r.ts = f.ts)
