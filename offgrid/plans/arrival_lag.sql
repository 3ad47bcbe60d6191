WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY device_id, ts
      ORDER BY batch_id, line_no, battery_ma NULLS LAST, system_mv NULLS LAST,
               solar_ma NULLS LAST, solar_mv NULLS LAST, boot_id) AS rn
    FROM readings) x
  WHERE rn = 1
), l AS (
  SELECT device_id, batch_id - epoch(ts)::BIGINT AS lag_s FROM d
)
SELECT device_id,
       CASE WHEN lag_s < 0 THEN 'ahead' WHEN lag_s <= 600 THEN '10m' WHEN lag_s <= 3600 THEN '1h'
            WHEN lag_s <= 21600 THEN '6h' WHEN lag_s <= 90000 THEN '25h' ELSE 'older' END AS band,
       count(*) AS readings, max(lag_s) AS max_lag_s
FROM l GROUP BY ALL
