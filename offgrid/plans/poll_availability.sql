WITH p AS (SELECT DISTINCT * FROM poll_responses)
SELECT device_id, endpoint, CAST(timezone('UTC', polled_at) AS DATE) AS day,
       count(*) AS polls, count(*) FILTER (WHERE NOT ok) AS failed,
       count(*) FILTER (WHERE ok AND NOT coalesce(contains(body, '</html>'), false)) AS cut_off,
       count(*) FILTER (WHERE NOT ok) / count(*) AS failed_share
FROM p GROUP BY ALL
