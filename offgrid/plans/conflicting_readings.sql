WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY device_id, ts
      ORDER BY batch_id, line_no, battery_ma NULLS LAST, system_mv NULLS LAST,
               solar_ma NULLS LAST, solar_mv NULLS LAST, boot_id) AS rn
  FROM readings
), v AS (
  SELECT device_id, ts,
         count(DISTINCT (coalesce(battery_ma::VARCHAR, 'N'), coalesce(system_mv::VARCHAR, 'N'),
                         coalesce(solar_ma::VARCHAR, 'N'), coalesce(solar_mv::VARCHAR, 'N'))) AS versions,
         count(*) AS deliveries, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
  FROM readings GROUP BY ALL
)
SELECT v.*, k.system_mv AS kept_system_mv, k.battery_ma AS kept_battery_ma
FROM v JOIN ranked k ON k.device_id = v.device_id AND k.ts = v.ts AND k.rn = 1
WHERE versions >= 2
