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
SELECT device_id, hour_utc, hour_local,
       CAST(sign(sum(mah_total)) * ((2 * abs(sum(mah_total)) + sum(sample_count)) // (2 * sum(sample_count))) AS BIGINT)
         AS mah_avg,
       sum(mah_total)::BIGINT AS mah_total, sum(sample_count)::BIGINT AS sample_count
FROM bins
WHERE mah_total IS NOT NULL AND sample_count IS NOT NULL
GROUP BY device_id, hour_utc, hour_local
HAVING sum(sample_count) <> 0
