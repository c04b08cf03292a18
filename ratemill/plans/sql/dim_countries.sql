-- Each combination of code, name and currency in the rate data.
-- uses: stg_exchange_rate
SELECT DISTINCT country_code, country_name, country_currency_code FROM stg_exchange_rate
