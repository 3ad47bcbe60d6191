WITH s AS (
  SELECT device_id, boot_id, ntp_epoch, min(rtc_epoch) AS rtc_epoch
  FROM clock_syncs WHERE ntp_epoch IS NOT NULL AND ntp_epoch <> 0 GROUP BY ALL
), l AS (
  SELECT *, lag(ntp_epoch) OVER (PARTITION BY device_id, boot_id ORDER BY ntp_epoch) AS prev FROM s
), p AS (
  SELECT device_id, boot_id, ntp_epoch, rtc_epoch - prev AS expected_sec, ntp_epoch - prev AS actual_sec
  FROM l WHERE prev IS NOT NULL
)
SELECT * FROM p
