WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY device_id, ts
      ORDER BY batch_id, line_no, battery_ma NULLS LAST, system_mv NULLS LAST,
               solar_ma NULLS LAST, solar_mv NULLS LAST, boot_id) AS rn
    FROM readings) x
  WHERE rn = 1
), s AS (
  SELECT DISTINCT device_id, boot_id, ntp_epoch FROM clock_syncs WHERE ntp_epoch IS NOT NULL AND ntp_epoch <> 0
), r AS (
  SELECT device_id, boot_id, ts, epoch(ts)::BIGINT AS e FROM d
), j AS (
  SELECT r.device_id, r.ts, r.e, s.ntp_epoch AS last_sync_epoch
  FROM r ASOF LEFT JOIN s ON r.device_id = s.device_id AND r.boot_id = s.boot_id AND r.e >= s.ntp_epoch
)
SELECT device_id, ts, last_sync_epoch, e - last_sync_epoch AS age_s,
       last_sync_epoch IS NULL OR e - last_sync_epoch > 60 AS stale
FROM j
