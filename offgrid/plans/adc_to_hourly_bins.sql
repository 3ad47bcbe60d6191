WITH s AS (
  SELECT device_id, boot_id, burst_id, channel, sample_no, min(adc) AS adc, min(ts) AS ts
  FROM adc_samples GROUP BY ALL
), b AS (
  SELECT device_id, boot_id, burst_id, channel, min(ts) AS ts, count(*) AS sample_count,
         sum(adc)::BIGINT AS adc_sum, min(adc) AS adc_min, max(adc) AS adc_max,
         (sum(adc)::BIGINT // count(*)) AS adc_mean
  FROM s GROUP BY ALL
), w AS (
  SELECT device_id, channel, floor(epoch(ts) / 600)::BIGINT * 600 AS wstart,
         count(*) AS nb, sum(adc_mean)::BIGINT AS sm
  FROM b GROUP BY ALL
), v AS (
  SELECT w.device_id, w.wstart, w.channel,
         c.a + (c.bn * greatest(0, (3300 * w.sm) // (w.nb * 4095) + c.offset_mv)) // c.bd AS value
  FROM w LEFT JOIN sensor_calibration c ON c.device_id = w.device_id AND c.channel = w.channel
), k AS (
  SELECT device_id, floor(epoch(ts) / 600)::BIGINT * 600 AS wstart, count(DISTINCT (boot_id, burst_id)) AS bursts
  FROM b GROUP BY ALL
), iv AS (
  SELECT k.device_id, to_timestamp(k.wstart + 600) AS ts,
         max(CASE WHEN v.channel = 'battery_current' THEN v.value END)::BIGINT AS battery_ma,
         max(CASE WHEN v.channel = 'system_voltage' THEN v.value END)::BIGINT AS system_mv,
         max(CASE WHEN v.channel = 'solar_current' THEN v.value END)::BIGINT AS solar_ma,
         max(CASE WHEN v.channel = 'solar_voltage' THEN v.value END)::BIGINT AS solar_mv,
         k.bursts
  FROM k JOIN v ON v.device_id = k.device_id AND v.wstart = k.wstart
  GROUP BY k.device_id, k.wstart, k.bursts
), h AS (
  SELECT device_id, floor((epoch(ts) - 600) / 3600)::BIGINT * 3600 AS hstart,
         sum(battery_ma)::BIGINT // count(*) AS battery_mah
  FROM iv WHERE battery_ma IS NOT NULL GROUP BY ALL
)
SELECT device_id, CAST(((hstart % 86400) + 86400) % 86400 // 3600 AS INTEGER) AS hour_utc,
       count(*) AS sample_count, sum(battery_mah)::BIGINT AS mah_total,
       (sum(battery_mah) // count(*))::BIGINT AS mah_avg, min(battery_mah) AS mah_min, max(battery_mah) AS mah_max
FROM h GROUP BY ALL
