WITH s AS (
  SELECT device_id, boot_id, ntp_epoch, min(rtc_epoch) AS rtc_epoch
  FROM clock_syncs WHERE ntp_epoch IS NOT NULL AND ntp_epoch <> 0 GROUP BY ALL
), l AS (
  SELECT *, lag(ntp_epoch) OVER (PARTITION BY device_id, boot_id ORDER BY ntp_epoch) AS prev FROM s
), p AS (
  SELECT device_id, boot_id, ntp_epoch, rtc_epoch - prev AS expected_sec, ntp_epoch - prev AS actual_sec
  FROM l WHERE prev IS NOT NULL
), w AS (
  SELECT device_id, boot_id, ntp_epoch,
         count(*) OVER f AS n, regr_slope(actual_sec, expected_sec) OVER f AS m,
         regr_intercept(actual_sec, expected_sec) OVER f AS b,
         regr_sxy(actual_sec, expected_sec) OVER f AS sxy, regr_sxx(actual_sec, expected_sec) OVER f AS sxx,
         regr_syy(actual_sec, expected_sec) OVER f AS syy,
         min(expected_sec) OVER f AS xmin, max(expected_sec) OVER f AS xmax
  FROM p
  WINDOW f AS (PARTITION BY device_id, boot_id ORDER BY ntp_epoch ROWS BETWEEN 47 PRECEDING AND CURRENT ROW)
), fm AS (
  SELECT device_id, boot_id, ntp_epoch, n >= 6 AND xmin <> xmax AS fitted,
         CASE WHEN n >= 6 AND xmin <> xmax THEN {
           'slope': m, 'intercept': trunc(round(b, 6))::BIGINT,
           'r100': trunc(round(100 * CASE WHEN syy > 0 THEN sxy / sqrt(sxx * syy) END, 6))::INTEGER,
           'm_numerator': (CASE WHEN m >= 1 THEN 32000 ELSE trunc(32000 * m) END)::BIGINT,
           'm_denominator': (CASE WHEN m >= 1 THEN trunc(32000 / m) ELSE 32000 END)::BIGINT} END AS model
  FROM w
), rd AS (
  SELECT device_id, boot_id, ntp_epoch, fitted,
         last_value(model IGNORE NULLS) OVER (PARTITION BY device_id, boot_id ORDER BY ntp_epoch
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mm
  FROM fm
), d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY device_id, ts
      ORDER BY batch_id, line_no, battery_ma NULLS LAST, system_mv NULLS LAST,
               solar_ma NULLS LAST, solar_mv NULLS LAST, boot_id) AS rn
    FROM readings) x
  WHERE rn = 1
), r AS (
  SELECT device_id, boot_id, ts, epoch(ts)::BIGINT AS e FROM d
), j AS (
  SELECT r.device_id, r.ts, r.e - rd.ntp_epoch AS el, rd.mm
  FROM r ASOF LEFT JOIN rd ON r.device_id = rd.device_id AND r.boot_id = rd.boot_id AND r.e >= rd.ntp_epoch
), c AS (
  SELECT device_id, ts,
         coalesce(CASE WHEN mm.m_denominator <> 0
                       THEN mm.intercept + (el * mm.m_numerator) // mm.m_denominator - el END, 0)::BIGINT AS drift_s
  FROM j
)
SELECT device_id, ts, drift_s, ts + to_seconds(drift_s) AS corrected_ts FROM c
