-- The ledger of an uninterrupted refresh, which a resumed one must equal.
-- uses: merged_rates
SELECT month_start, responses, failed_responses, count(*) FILTER (action = 'inserted') AS rows_inserted,
       count(*) FILTER (action = 'updated') AS rows_updated, count(action) AS stored_rows
FROM (SELECT date_trunc('month', run_date)::DATE AS month_start, count(*) AS responses,
             count(*) FILTER (NOT usable) AS failed_responses
      FROM opened_rate_replies GROUP BY ALL)
LEFT JOIN merged_rates ON date = month_start::VARCHAR
GROUP BY ALL
