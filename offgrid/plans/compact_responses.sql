WITH kept AS (SELECT DISTINCT * FROM poll_responses),
landed AS (
  SELECT endpoint, CAST(timezone('UTC', polled_at) AS DATE) AS day, count(*) AS landed
  FROM poll_responses GROUP BY 1, 2
)
SELECT endpoint, day, max(landed) AS landed, count(*) AS stored,
       CAST(coalesce(sum(length(body)), 0) AS BIGINT) AS body_chars
FROM (SELECT *, CAST(timezone('UTC', polled_at) AS DATE) AS day FROM kept) k JOIN landed USING (endpoint, day)
GROUP BY endpoint, day
