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
), r AS (
  SELECT d.device_id, d.boot_id, d.ts, d.battery_ma,
         to_timestamp(((epoch(ts)::BIGINT - 600) - ((epoch(ts)::BIGINT - 600) % 3600 + 3600) % 3600)) AS hour_start
  FROM d WHERE battery_ma IS NOT NULL
), x AS (
  SELECT r.*,
         sum(battery_ma) OVER (PARTITION BY device_id, boot_id, hour_start ORDER BY ts) AS s,
         count(*) OVER (PARTITION BY device_id, boot_id, hour_start ORDER BY ts) AS n,
         min(ts) OVER (PARTITION BY device_id, boot_id) - INTERVAL 600 SECOND AS boot_start
  FROM r
)
SELECT x.device_id, x.boot_id, x.ts,
       (coalesce((SELECT sum(battery_mah) FROM hourly h
                  WHERE h.device_id = x.device_id AND h.boot_id = x.boot_id AND h.hour_start < x.hour_start), 0)
        + (s * (epoch(x.ts)::BIGINT - epoch(greatest(x.hour_start, x.boot_start))::BIGINT)) // (n * 3600))::BIGINT
         AS net_mah
FROM x
