WITH s AS (
  SELECT device_id, boot_id, burst_id, channel, sample_no, min(adc) AS adc, min(ts) AS ts
  FROM adc_samples GROUP BY ALL
), b AS (
  SELECT device_id, boot_id, burst_id, channel, min(ts) AS ts, count(*) AS sample_count,
         sum(adc)::BIGINT AS adc_sum, min(adc) AS adc_min, max(adc) AS adc_max,
         (sum(adc)::BIGINT // count(*)) AS adc_mean
  FROM s GROUP BY ALL
), p AS (
  SELECT b.*, c.a, c.bn, c.bd, c.unit,
         greatest(0, (3300 * b.adc_sum) // (b.sample_count * 4095) + c.offset_mv)::BIGINT AS pin_mv
  FROM b JOIN sensor_calibration c ON c.device_id = b.device_id AND c.channel = b.channel
)
SELECT device_id, boot_id, burst_id, channel, ts, pin_mv, a + (bn * pin_mv) // bd AS value, unit FROM p
