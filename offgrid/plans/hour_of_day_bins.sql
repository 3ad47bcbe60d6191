WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY device_id, ts
      ORDER BY batch_id, line_no, battery_ma NULLS LAST, system_mv NULLS LAST,
               solar_ma NULLS LAST, solar_mv NULLS LAST, boot_id) AS rn
    FROM readings) x
  WHERE rn = 1
), h AS (
  SELECT device_id, boot_id,
         to_timestamp(((epoch(ts)::BIGINT - 600) - ((epoch(ts)::BIGINT - 600) % 3600 + 3600) % 3600)) AS hour_start,
         count(*) AS readings, sum(battery_ma)::BIGINT AS s
  FROM d WHERE battery_ma IS NOT NULL
  GROUP BY ALL
), hourly AS (
  SELECT device_id, boot_id, hour_start, readings, s // readings AS battery_mah FROM h
)
SELECT device_id, boot_id, CAST(hour(timezone('UTC', hour_start)) AS INTEGER) AS hour_utc,
       count(*) AS sample_count, sum(battery_mah)::BIGINT AS mah_total,
       (sum(battery_mah) // count(*))::BIGINT AS mah_avg,
       min(battery_mah) AS mah_min, max(battery_mah) AS mah_max
FROM hourly GROUP BY ALL
