WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY device_id, ts
      ORDER BY batch_id, line_no, battery_ma NULLS LAST, system_mv NULLS LAST,
               solar_ma NULLS LAST, solar_mv NULLS LAST) AS rn
    FROM readings) x
  WHERE rn = 1
), g AS (
  SELECT d.device_id, CAST(timezone(v.tz, d.ts) AS DATE) AS local_date,
         CAST(sum(solar_ma) AS BIGINT) AS s, count(solar_ma) AS n, max(solar_mv) AS peak_solar_mv,
         count(solar_mv) AS volts, count(*) FILTER (WHERE solar_mv > 13000) AS charging
  FROM d JOIN devices v USING (device_id)
  GROUP BY 1, 2
)
SELECT device_id, local_date,
       CASE WHEN n > 0 THEN CAST(sign(24 * s) * ((2 * abs(24 * s) + n) // (2 * n)) AS BIGINT) END AS solar_mah,
       peak_solar_mv, CASE WHEN volts > 0 THEN charging / 6.0 END AS charging_hours
FROM g
