-- The observations of successful calls.
-- uses: indicator_flatten
SELECT * EXCLUDE (response_id) FROM indicator_flatten
WHERE response_id IN (SELECT response_id FROM indicator_responses WHERE http_status < 400)
