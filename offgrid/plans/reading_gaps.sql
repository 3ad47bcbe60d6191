WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY device_id, ts
      ORDER BY batch_id, line_no, battery_ma NULLS LAST, system_mv NULLS LAST,
               solar_ma NULLS LAST, solar_mv NULLS LAST, boot_id) AS rn
    FROM readings) x
  WHERE rn = 1
), l AS (
  SELECT device_id, boot_id, ts,
         lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS prev_ts,
         lag(boot_id) OVER (PARTITION BY device_id ORDER BY ts) AS prev_boot
  FROM d
)
SELECT device_id, prev_ts AS gap_start, ts AS gap_end,
       epoch(ts)::BIGINT - epoch(prev_ts)::BIGINT AS gap_s,
       (epoch(ts)::BIGINT - epoch(prev_ts)::BIGINT) // 600 - 1 AS missing,
       boot_id <> prev_boot AS reboot
FROM l
WHERE prev_ts IS NOT NULL AND epoch(ts)::BIGINT - epoch(prev_ts)::BIGINT > 900
