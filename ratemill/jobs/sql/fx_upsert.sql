-- The merged raw rates, with the rate as a number.
-- uses: merged_rates
SELECT country_name, country_currency_code,
       CASE WHEN regexp_full_match(usd_exchange_rate, '[0-9eE.+ -]+') AND isfinite(TRY_CAST(usd_exchange_rate AS DOUBLE))
            THEN TRY_CAST(usd_exchange_rate AS DOUBLE) END AS usd_rate,
       date_timestamp, date, source, action
FROM merged_rates
