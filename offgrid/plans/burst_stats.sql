WITH s AS (
  SELECT device_id, boot_id, burst_id, channel, sample_no, min(adc) AS adc, min(ts) AS ts
  FROM adc_samples GROUP BY ALL
), b AS (
  SELECT device_id, boot_id, burst_id, channel, min(ts) AS ts, count(*) AS sample_count,
         sum(adc)::BIGINT AS adc_sum, min(adc) AS adc_min, max(adc) AS adc_max,
         (sum(adc)::BIGINT // count(*)) AS adc_mean
  FROM s GROUP BY ALL
)
SELECT * FROM b
