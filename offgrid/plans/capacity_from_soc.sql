-- capacity figures implied by each reading's state of charge; state of charge per reading: rest formula, or the mode's voltage curves (lowest or highest outside their
-- rates, else the two neighbours blended), then the first falling segment that holds the voltage
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY device_id, ts
      ORDER BY batch_id, line_no, battery_ma NULLS LAST, system_mv NULLS LAST,
               solar_ma NULLS LAST, solar_mv NULLS LAST, boot_id) AS rn
    FROM readings) x
  WHERE rn = 1
), r AS (
  SELECT d.device_id, d.ts, d.system_mv::DOUBLE AS v, d.system_mv, d.battery_ma,
         coalesce(dv.capacity_mah, 300000) AS cap
  FROM d LEFT JOIN devices dv USING (device_id)
  WHERE d.system_mv IS NOT NULL AND d.battery_ma IS NOT NULL
), m AS (
  SELECT *, CAST((1000 * battery_ma::BIGINT) // cap AS INTEGER) AS rate FROM r
), k AS (
  SELECT *, CASE WHEN rate >= -10 AND rate < 10 AND system_mv > 11200 THEN 'rest'
                 WHEN rate >= 10 THEN 'charge' ELSE 'discharge' END AS mode,
         abs(rate) AS ar
  FROM m
), cs AS (
  SELECT mode, list({'rate': rate, 'mv': mv} ORDER BY rate) AS curves
  FROM (SELECT DISTINCT mode, rate, mv FROM soc_curves) s GROUP BY mode
), j AS (
  SELECT k.*, cs.curves,
         list_extract(list_filter(cs.curves, lambda c: c.rate <= k.ar), -1) AS lo,
         list_extract(list_filter(cs.curves, lambda c: c.rate > k.ar), 1) AS hi
  FROM k LEFT JOIN cs USING (mode)
), c AS (
  SELECT j.*,
         CASE WHEN mode = 'rest' THEN NULL
              WHEN ar <= curves[1].rate THEN list_transform(curves[1].mv, lambda x: x::DOUBLE)
              WHEN ar >= curves[-1].rate THEN list_transform(curves[-1].mv, lambda x: x::DOUBLE)
              ELSE list_transform(range(1, 11), lambda i: lo.mv[i] + ((ar - lo.rate) / (hi.rate - lo.rate)) * (hi.mv[i] - lo.mv[i]))
         END AS cv
  FROM j
), s AS (
  SELECT c.*,
         list_extract(list_filter(range(0, 9), lambda i: cv[i + 1] > cv[i + 2] AND cv[i + 1] >= v AND v >= cv[i + 2]), 1)
           AS seg
  FROM c
), soc AS (
SELECT device_id, ts, cap, rate, mode,
       CAST(CASE WHEN mode = 'rest'
                 THEN greatest(0, trunc(least(100.0, 1.9::DOUBLE * v * v / 100000 - 0.3874::DOUBLE * v + 1962.7::DOUBLE)))
                 WHEN v >= cv[1] THEN 100
                 WHEN v < cv[10] THEN 0
                 ELSE least(100, greatest(0, 10 * (9 - seg) + floor(10 * (v - cv[seg + 2]) / (cv[seg + 1] - cv[seg + 2]))))
            END AS INTEGER) AS soc_pct
FROM s
)
SELECT device_id, ts, soc_pct,
       least(0, (soc_pct * cap) // 100 - cap)::BIGINT AS discharged_mah,
       cap::BIGINT AS full_mah,
       (cap + least(0, (soc_pct * cap) // 100 - cap))::BIGINT AS available_mah,
       (cap + least(0, (soc_pct * cap) // 100 - cap))::DOUBLE / cap AS fill_ratio
FROM soc
