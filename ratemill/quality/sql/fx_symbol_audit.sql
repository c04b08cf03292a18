-- Per currency, how usable replies answered the requests for it.
-- uses: fx_flatten
SELECT currency_code, count(asked) AS requested, count(asked) FILTER (given IS NULL) AS left_out,
       count(asked) FILTER (given AND NOT coalesce(usd_rate > 0, false)) AS unusable,
       count(given) FILTER (asked IS NULL) AS unrequested
FROM (SELECT DISTINCT response_id, unnest(symbols) AS currency_code, true AS asked
      FROM opened_rate_replies WHERE usable)
FULL JOIN (SELECT response_id, country_currency_code AS currency_code, usd_rate, true AS given FROM fx_flatten)
USING (response_id, currency_code)
WHERE currency_code IS NOT NULL
GROUP BY ALL
