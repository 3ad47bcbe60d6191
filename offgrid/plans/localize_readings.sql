WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY device_id, ts
      ORDER BY batch_id, line_no, battery_ma NULLS LAST, system_mv NULLS LAST,
               solar_ma NULLS LAST, solar_mv NULLS LAST, boot_id) AS rn
    FROM readings) x
  WHERE rn = 1
)
SELECT d.device_id, d.ts,
       timezone(v.tz, d.ts) AS local_ts,
       CAST(timezone(v.tz, d.ts) AS DATE) AS local_date,
       CAST(hour(timezone(v.tz, d.ts)) AS INTEGER) AS local_hour,
       strftime(timezone(v.tz, d.ts), '%a') AS weekday,
       CAST((epoch(timezone(v.tz, d.ts)) - epoch(d.ts)) / 60 AS INTEGER) AS utc_offset_min
FROM d JOIN devices v USING (device_id)
