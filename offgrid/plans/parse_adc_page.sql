WITH p AS (
  SELECT DISTINCT * FROM poll_responses WHERE endpoint = 'adc' AND ok AND body IS NOT NULL
), m AS (
  SELECT device_id, batch_id, polled_at,
         regexp_extract_all(body, 'analog input (-?\d+) is (-?\d+)<br', 1) AS ns,
         regexp_extract_all(body, 'analog input (-?\d+) is (-?\d+)<br', 2) AS vs
  FROM p
), u AS (
  SELECT device_id, batch_id, polled_at, i, TRY_CAST(ns[i] AS INTEGER) AS input_no, TRY_CAST(vs[i] AS INTEGER) AS adc
  FROM m, range(1, len(ns) + 1) r(i)
)
SELECT device_id, batch_id, polled_at, input_no, adc FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, batch_id, input_no ORDER BY i) AS rn
  FROM u WHERE input_no IS NOT NULL AND adc IS NOT NULL) x
WHERE rn = 1
