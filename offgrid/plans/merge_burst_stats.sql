WITH s AS (
  SELECT device_id, boot_id, burst_id, channel, sample_no, min(adc) AS adc, min(ts) AS ts
  FROM adc_samples GROUP BY ALL
), b AS (
  SELECT device_id, boot_id, burst_id, channel, min(ts) AS ts, count(*) AS sample_count,
         sum(adc)::BIGINT AS adc_sum, min(adc) AS adc_min, max(adc) AS adc_max,
         (sum(adc)::BIGINT // count(*)) AS adc_mean
  FROM s GROUP BY ALL
), m AS (
  SELECT device_id, channel, to_timestamp(floor(epoch(ts) / 600) * 600) AS window_start,
         count(*) AS bursts, sum(sample_count)::BIGINT AS sample_count, sum(adc_sum)::BIGINT AS adc_sum,
         min(adc_min) AS adc_min, max(adc_max) AS adc_max
  FROM b GROUP BY ALL
), p AS (
  SELECT m.*, c.a, c.bn, c.bd,
         CASE WHEN c.offset_mv IS NOT NULL
              THEN greatest(0, (3300 * m.adc_sum) // (m.sample_count * 4095) + c.offset_mv)::BIGINT END AS pin_mv
  FROM m LEFT JOIN sensor_calibration c ON c.device_id = m.device_id AND c.channel = m.channel
)
SELECT device_id, channel, window_start, bursts, sample_count, adc_sum, adc_min, adc_max, pin_mv,
       a + (bn * pin_mv) // bd AS value
FROM p
