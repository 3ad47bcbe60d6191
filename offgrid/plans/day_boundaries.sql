WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY device_id, ts
      ORDER BY batch_id, line_no, battery_ma NULLS LAST, system_mv NULLS LAST,
               solar_ma NULLS LAST, solar_mv NULLS LAST, boot_id) AS rn
    FROM readings) x
  WHERE rn = 1
), l AS (
  SELECT d.*, CAST(timezone(v.tz, d.ts) AS DATE) AS local_date
  FROM d JOIN devices v USING (device_id)
)
SELECT device_id, local_date, min(ts) AS first_ts, max(ts) AS last_ts,
       first(system_mv ORDER BY ts) AS start_mv, last(system_mv ORDER BY ts) AS end_mv,
       last(system_mv ORDER BY ts) - first(system_mv ORDER BY ts) AS diff_mv
FROM l GROUP BY device_id, local_date
