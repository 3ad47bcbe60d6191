WITH s AS (
  SELECT device_id, boot_id, ntp_epoch, min(rtc_epoch) AS rtc_epoch
  FROM clock_syncs WHERE ntp_epoch IS NOT NULL AND ntp_epoch <> 0 GROUP BY ALL
), l AS (
  SELECT *, lag(ntp_epoch) OVER (PARTITION BY device_id, boot_id ORDER BY ntp_epoch) AS prev FROM s
), p AS (
  SELECT device_id, boot_id, ntp_epoch, rtc_epoch - prev AS expected_sec, ntp_epoch - prev AS actual_sec
  FROM l WHERE prev IS NOT NULL
), f AS (
  SELECT device_id, boot_id, count(*) AS pairs,
         regr_slope(actual_sec, expected_sec) AS m, regr_intercept(actual_sec, expected_sec) AS b,
         CASE WHEN var_pop(actual_sec) > 0 THEN corr(actual_sec, expected_sec) END AS r
  FROM p GROUP BY ALL
  HAVING count(*) >= 6 AND min(expected_sec) <> max(expected_sec)
)
SELECT device_id, boot_id, pairs, m AS slope, trunc(round(b, 6))::BIGINT AS intercept,
       trunc(round(100 * r, 6))::INTEGER AS r100,
       CASE WHEN m >= 1 THEN 32000 ELSE trunc(32000 * m) END::BIGINT AS m_numerator,
       CASE WHEN m >= 1 THEN trunc(32000 / m) ELSE 32000 END::BIGINT AS m_denominator
FROM f
