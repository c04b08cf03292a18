-- The raw rate table after the fetched rates are merged in, and what happened to each row.
-- uses: last_fetched_rates
SELECT s.country_name, country_currency_code, b.usd_exchange_rate, b.date_timestamp, date, b.source, 'updated' AS action
FROM exchange_rate_raw s JOIN last_fetched_rates b USING (country_currency_code, date)
UNION ALL
SELECT *, 'kept' FROM exchange_rate_raw ANTI JOIN last_fetched_rates USING (country_currency_code, date)
UNION ALL
SELECT * EXCLUDE (response_id, usd_rate), 'inserted'
FROM last_fetched_rates ANTI JOIN exchange_rate_raw USING (country_currency_code, date)
