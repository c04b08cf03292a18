-- One raw rate row per usable reply and currency. Numbers are quoted first, to keep their spelling.
-- uses: opened_rate_replies
SELECT response_id, c.country_name, currency AS country_currency_code, rate AS usd_exchange_rate,
       doc ->> '$.timestamp' AS date_timestamp, strftime(run_date, '%Y-%m-01') AS date, 'open_exchange_rates' AS source,
       CASE WHEN regexp_full_match(rate, '[0-9eE.+ -]+') AND isfinite(TRY_CAST(rate AS DOUBLE))
            THEN TRY_CAST(rate AS DOUBLE) END AS usd_rate
FROM (SELECT response_id, run_date, doc, unnest(json_keys(doc, '$.rates')) AS currency,
             unnest(doc ->> '$.rates.*') AS rate, generate_subscripts(json_keys(doc, '$.rates'), 1) AS place
      FROM (SELECT * REPLACE (regexp_replace(doc, '([^\\]"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g') AS doc)
            FROM opened_rate_replies WHERE usable))
LEFT JOIN countries c ON c.currency_code = currency
QUALIFY place = max(place) OVER (PARTITION BY response_id, currency)
