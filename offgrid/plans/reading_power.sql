WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY device_id, ts
      ORDER BY batch_id, line_no, battery_ma NULLS LAST, system_mv NULLS LAST,
               solar_ma NULLS LAST, solar_mv NULLS LAST, boot_id) AS rn
    FROM readings) x
  WHERE rn = 1
)
SELECT device_id, ts,
       (battery_ma::BIGINT * system_mv) // 1000 AS battery_mw,
       (solar_ma::BIGINT * solar_mv) // 1000 AS solar_mw
FROM d
