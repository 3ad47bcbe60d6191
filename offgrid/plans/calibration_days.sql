WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY device_id, ts
      ORDER BY batch_id, line_no, battery_ma NULLS LAST, system_mv NULLS LAST,
               solar_ma NULLS LAST, solar_mv NULLS LAST, boot_id) AS rn
    FROM readings) x
  WHERE rn = 1
), l AS (
  SELECT d.*, timezone(v.tz, d.ts) AS local_ts, CAST(timezone(v.tz, d.ts) AS DATE) AS local_date
  FROM d JOIN devices v USING (device_id)
), g AS (
  SELECT device_id, local_date, count(*) AS datacount,
         avg(solar_ma) AS avg_solar_ma, avg(battery_ma) AS avg_battery_ma,
         CAST(sum(CASE WHEN hour(local_ts) IN (23, 0, 1, 2, 3, 4) THEN coalesce(battery_ma, 0) ELSE 0 END) AS BIGINT)
           AS night_battery_ma,
         min(local_ts) AS min_time, max(local_ts) AS max_time,
         first(system_mv ORDER BY ts) AS start_mv, last(system_mv ORDER BY ts) AS end_mv
  FROM l GROUP BY ALL
)
SELECT device_id, local_date, datacount, avg_solar_ma, avg_battery_ma, night_battery_ma,
       min_time, max_time, start_mv, end_mv, end_mv - start_mv AS diff_mv
FROM g
WHERE datacount BETWEEN 140 AND 144 AND start_mv < 13000 AND end_mv < 13000
  AND year(local_date) >= 2020
