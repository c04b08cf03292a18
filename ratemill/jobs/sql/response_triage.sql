-- The verdict on each reply, and the rows that it gives.
-- uses: fx_flatten, indicator_flatten
WITH replies AS (
    SELECT 'fx' AS feed, response_id, http_status, doc, NOT usable AS invalid,
           (SELECT count(*) FROM fx_flatten f WHERE f.response_id = r.response_id) AS row_count
    FROM opened_rate_replies r
    UNION ALL
    SELECT 'indicator', response_id, http_status, doc,
           response_id IN (SELECT response_id FROM kept_observations WHERE NOT sound),
           (SELECT count(*) FROM indicator_flatten f WHERE f.response_id = r.response_id)
    FROM opened_indicator_replies r
)
SELECT feed, response_id,
       CASE WHEN http_status IS NULL THEN 'transport_error' WHEN http_status >= 400 THEN 'http_error'
            WHEN doc IS NULL THEN 'not_json' WHEN invalid THEN 'invalid'
            WHEN row_count = 0 THEN 'no_data' ELSE 'ok' END AS verdict,
       row_count
FROM replies
