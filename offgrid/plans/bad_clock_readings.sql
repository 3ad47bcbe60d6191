SELECT DISTINCT device_id, ts, batch_id, line_no, epoch(ts)::BIGINT - batch_id AS lead_s,
       CASE WHEN epoch(ts)::BIGINT > batch_id THEN 'ahead of poll' ELSE 'older than ring' END AS reason
FROM readings
WHERE epoch(ts)::BIGINT > batch_id OR epoch(ts)::BIGINT < batch_id - 25 * 3600
