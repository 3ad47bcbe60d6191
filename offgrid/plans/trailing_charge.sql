WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY device_id, ts
      ORDER BY batch_id, line_no, battery_ma NULLS LAST, system_mv NULLS LAST,
               solar_ma NULLS LAST, solar_mv NULLS LAST, boot_id) AS rn
    FROM readings) x
  WHERE rn = 1
), w AS (
  SELECT device_id, boot_id, ts,
         count(*) OVER f AS n,
         epoch(max(ts) OVER f)::BIGINT - epoch(min(ts) OVER f)::BIGINT AS span_s,
         sum(battery_ma) OVER f AS s
  FROM d WHERE battery_ma IS NOT NULL
  WINDOW f AS (PARTITION BY device_id, boot_id ORDER BY ts ROWS BETWEEN 143 PRECEDING AND CURRENT ROW)
)
SELECT device_id, boot_id, ts, CAST(n AS INTEGER) AS readings, span_s,
       ((span_s * s) // (n * 3600))::BIGINT AS trailing_mah
FROM w
