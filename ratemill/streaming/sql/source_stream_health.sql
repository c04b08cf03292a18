-- Replies and errors per feed and hour.
SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
       count(*) - count(http_status) AS transport_errors, count(*) FILTER (http_status >= 400) AS http_errors,
       responses >= 3 AND 2 * (transport_errors + http_errors) >= responses AS outage
FROM (SELECT 'fx' AS feed, response_id, fetched_at, http_status FROM fx_responses
      UNION SELECT 'indicator', response_id, fetched_at, http_status FROM indicator_responses)
GROUP BY feed, hour_start
