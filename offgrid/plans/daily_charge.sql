WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY device_id, ts
      ORDER BY batch_id, line_no, battery_ma NULLS LAST, system_mv NULLS LAST,
               solar_ma NULLS LAST, solar_mv NULLS LAST) AS rn
    FROM readings) x
  WHERE rn = 1
), l AS (
  SELECT d.device_id, d.battery_ma, d.solar_ma,
         CAST(timezone(v.tz, d.ts) AS DATE) AS local_date,
         CAST(timezone(v.tz, TIMESTAMPTZ '2026-10-01 00:00:00+00') AS DATE) AS as_of_date
  FROM d JOIN devices v USING (device_id)
), g AS (
  SELECT device_id, local_date,
         CAST(sum(battery_ma) AS BIGINT) AS sb, count(battery_ma) AS nb,
         CAST(sum(solar_ma) AS BIGINT) AS ss, count(solar_ma) AS ns
  FROM l WHERE local_date <> as_of_date
  GROUP BY device_id, local_date
), r AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY local_date DESC) AS rk FROM g
)
SELECT device_id, local_date,
       CAST(sign(24 * sb) * ((2 * abs(24 * sb) + nb) // (2 * nb)) AS BIGINT) AS battery_mah,
       CAST(sign(24 * ss) * ((2 * abs(24 * ss) + ns) // (2 * ns)) AS BIGINT) AS solar_mah
FROM r
WHERE rk <= 365 AND nb > 0 AND ns > 0
