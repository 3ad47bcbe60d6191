WITH p AS (
  SELECT DISTINCT * FROM poll_responses WHERE endpoint = 'hourly' AND ok AND body IS NOT NULL
), l AS (
  SELECT p.device_id, p.batch_id, p.polled_at, v.tz,
         list_filter(list_slice(string_split_regex(body, '\r?\n'), 3, 1000000),
                     lambda x: trim(x) <> '' AND trim(x) <> '</html>') AS lines
  FROM p LEFT JOIN devices v USING (device_id)
), u AS (
  SELECT device_id, batch_id, polled_at, tz, i AS line_no, trim(lines[i]) AS t
  FROM l, range(1, len(lines) + 1) r(i)
), s AS (
  SELECT device_id, batch_id, polled_at, tz, line_no,
         TRY_CAST(regexp_extract(t, '^(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),<br />$', 1) AS INTEGER) AS hour_utc,
         TRY_CAST(regexp_extract(t, '^(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),<br />$', 2) AS INTEGER) AS hour_local,
         TRY_CAST(regexp_extract(t, '^(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),<br />$', 4) AS BIGINT) AS total,
         TRY_CAST(regexp_extract(t, '^(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),<br />$', 5) AS BIGINT) AS cnt
  FROM u WHERE regexp_matches(t, '^(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),(-?\d+),<br />$')
), k AS (
  SELECT *, lag(cnt) OVER w AS pc, lag(total) OVER w AS pt FROM s
  WINDOW w AS (PARTITION BY device_id, hour_utc ORDER BY batch_id, line_no)
), g AS (
  SELECT *, coalesce(cnt < pc, false) AS reset,
         sum(CASE WHEN cnt < pc THEN 1 ELSE 0 END) OVER (PARTITION BY device_id, hour_utc ORDER BY batch_id, line_no
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS generation,
         CASE WHEN pc IS NULL OR cnt < pc THEN total ELSE total - pt END AS inc_total,
         CASE WHEN pc IS NULL OR cnt < pc THEN cnt ELSE cnt - pc END AS inc_count,
         CAST(month(timezone(coalesce(tz, 'UTC'), polled_at)) AS INTEGER) AS for_month
  FROM k
), b AS (
  SELECT device_id, hour_utc, generation::BIGINT AS generation, for_month,
         arg_max(hour_local, (batch_id, line_no)) AS hour_local,
         sum(inc_total)::BIGINT AS mah_total, sum(inc_count)::BIGINT AS sample_count
  FROM g GROUP BY device_id, hour_utc, generation, for_month
  HAVING sum(inc_count) > 0
), bins AS (
  SELECT device_id, hour_utc, generation, for_month, hour_local, mah_total, sample_count FROM b
)
, d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY device_id, ts
      ORDER BY batch_id, line_no, battery_ma NULLS LAST, system_mv NULLS LAST,
               solar_ma NULLS LAST, solar_mv NULLS LAST, boot_id) AS rn
    FROM readings) x
  WHERE rn = 1
), solar AS (
  SELECT d.device_id, CAST(month(timezone(v.tz, d.ts)) AS INTEGER) AS for_month,
         CAST(hour(timezone('UTC', d.ts)) AS INTEGER) AS hour_utc,
         sum(solar_ma)::BIGINT AS ss, count(solar_ma) AS ns
  FROM d JOIN devices v USING (device_id)
  GROUP BY ALL
), battery AS (
  SELECT device_id, for_month, hour_utc, sum(mah_total)::BIGINT AS mt, sum(sample_count)::BIGINT AS sc
  FROM bins WHERE hour_local IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT v.device_id, m.for_month, h.hour_utc,
         CAST(least(epoch(timezone(v.tz, TIMESTAMPTZ '2026-01-15 00:00:00+00')) - epoch(TIMESTAMPTZ '2026-01-15 00:00:00+00'),
                    epoch(timezone(v.tz, TIMESTAMPTZ '2026-07-15 00:00:00+00')) - epoch(TIMESTAMPTZ '2026-07-15 00:00:00+00'))
              AS BIGINT) AS std_s
  FROM devices v, range(1, 13) m(for_month), range(0, 24) h(hour_utc)
)
SELECT g.device_id, CAST(g.for_month AS INTEGER) AS for_month, CAST(g.hour_utc AS INTEGER) AS hour_utc,
       CAST(((g.hour_utc + trunc(g.std_s / 3600)) % 24 + 24) % 24 AS INTEGER) AS hour_local,
       coalesce(CAST(CASE WHEN s.ns > 0 THEN sign(s.ss) * ((2 * abs(s.ss) + s.ns) // (2 * s.ns)) END AS BIGINT), 0)
         AS solar_mah_avg,
       coalesce(CAST(CASE WHEN b.sc > 0 THEN sign(b.mt) * ((2 * abs(b.mt) + b.sc) // (2 * b.sc)) END AS BIGINT), 0)
         AS mah_avg,
       coalesce(b.mt, 0) AS mah_total, coalesce(b.sc, 0) AS sample_count
FROM grid g
LEFT JOIN battery b ON b.device_id = g.device_id AND b.for_month = g.for_month AND b.hour_utc = g.hour_utc
LEFT JOIN solar s ON s.device_id = g.device_id AND s.for_month = g.for_month AND s.hour_utc = g.hour_utc
