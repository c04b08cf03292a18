-- The merged raw rates as the staging view shows them.
-- uses: merged_rates
SELECT c.country_code, r.country_name, r.country_currency_code,
       CASE WHEN regexp_full_match(r.usd_exchange_rate, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(TRY_CAST(trim(r.usd_exchange_rate) AS DECIMAL(38, 20)) AS DECIMAL(8, 3))
       END AS exchange_rate,
       r.date,
       CASE WHEN regexp_full_match(r.date, '\d{4}-\d{2}-\d{2}') THEN year(TRY_CAST(r.date AS DATE))::INT END AS year,
       r.action
FROM merged_rates r LEFT JOIN countries c ON c.currency_code = r.country_currency_code
