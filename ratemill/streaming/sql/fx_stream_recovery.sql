-- Each failed call with the first success of its request in the next twenty minutes.
SELECT f.response_id, f.request_id, f.fetched_at AS failed_at, s.response_id AS recovery_id, s.fetched_at AS recovered_at
FROM fx_responses f
LEFT JOIN fx_responses s ON s.request_id = f.request_id AND s.http_status < 400
                        AND s.fetched_at > f.fetched_at AND s.fetched_at <= f.fetched_at + INTERVAL 20 MINUTE
WHERE f.http_status IS NULL OR f.http_status >= 400
QUALIFY row_number() OVER (PARTITION BY f.response_id ORDER BY s.fetched_at, s.response_id) = 1
