WITH s AS (
  SELECT device_id, boot_id, burst_id, channel, sample_no, min(adc) AS adc
  FROM adc_samples WHERE channel IN ('battery_current', 'solar_current') GROUP BY ALL
), g AS (
  SELECT device_id, boot_id, channel, count(*) AS sample_count, sum(adc)::BIGINT AS adc_sum FROM s GROUP BY ALL
)
SELECT g.device_id, g.boot_id, g.channel, g.sample_count, g.adc_sum, g.adc_sum // g.sample_count AS adc_mean,
       c.a + (c.bn * greatest(0, (3300 * g.adc_sum) // (g.sample_count * 4095) + c.offset_mv)) // c.bd AS value
FROM g LEFT JOIN sensor_calibration c ON c.device_id = g.device_id AND c.channel = g.channel
