WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY device_id, ts
      ORDER BY batch_id, line_no, battery_ma NULLS LAST, system_mv NULLS LAST,
               solar_ma NULLS LAST, solar_mv NULLS LAST, boot_id) AS rn
    FROM readings) x
  WHERE rn = 1
)
SELECT * FROM (
  SELECT device_id, ts,
         CAST(row_number() OVER (PARTITION BY device_id ORDER BY ts DESC) AS INTEGER) AS rank,
         battery_ma, system_mv, solar_ma, solar_mv
  FROM d) r
WHERE rank <= 144
