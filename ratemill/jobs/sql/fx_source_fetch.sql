-- How far each request gets within four attempts.
-- uses: opened_rate_replies
WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt, response_id) AS turn
    FROM opened_rate_replies QUALIFY turn <= 4
), ends AS (
    SELECT request_id, coalesce(min(turn) FILTER (usable), max(turn)) AS turn FROM tries GROUP BY ALL
)
SELECT l.request_id,
       'https://rates.example/api/historical/' || strftime(f.run_date, '%Y-%m-01') || '.json?symbols='
           || coalesce(array_to_string(f.symbols, ','), '') AS url,
       l.turn::INT AS attempts, l.response_id, l.http_status, CASE WHEN l.usable THEN 'ok' ELSE 'failed' END AS outcome
FROM tries l JOIN ends USING (request_id, turn) JOIN tries f ON f.request_id = l.request_id AND f.turn = 1
