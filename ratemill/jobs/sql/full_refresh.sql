-- Rows per relation and failing rows per check after both refreshes.
-- uses: fx_refresh, indicator_refresh
WITH relations AS (
    SELECT (SELECT count(*) FROM merged_rates) AS exchange_rate_raw,
           (SELECT count(*) FROM restaged_rates) AS stg_exchange_rate,
           (SELECT count(*) FROM fx_refresh) AS fct_usd_avg,
           (SELECT count(*) FROM (SELECT DISTINCT country_name, country_currency_code FROM merged_rates)) AS dim_countries,
           (SELECT count(*) FROM indicator_refresh) AS indicator_raw,
           (SELECT count(*) FROM indicator_refresh) AS stg_indicator,
           (SELECT count(*) FROM indicator_refresh) AS fct_indicator,
           (SELECT count(*) FROM (SELECT indicator_code, indicator_name FROM stg_indicator
                                  UNION SELECT indicator_code, indicator_name FROM indicator_flatten)) AS dim_indicators
), checks AS (
    SELECT count(*) - count(country_code) AS "country_code.not_null",
           count(*) - count(country_name) AS "country_name.not_null",
           count(*) - count(country_currency_code) AS "country_currency_code.not_null",
           count(*) - count(exchange_rate) AS "exchange_rate.not_null",
           count(*) - count(date) AS "date.not_null",
           count(*) - count(year) AS "year.not_null",
           count(*) - count(year) AS "month.not_null",
           count(*) - count(year) AS "day.not_null",
           0 AS "country_code.accepted_values", 0 AS "month.between", 0 AS "day.between",
           count(country_name) FILTER (country_name NOT IN (SELECT country_name FROM countries))
               AS "country_name.accepted_values",
           count(country_currency_code) - count(country_code) AS "country_currency_code.accepted_values",
           count(*) FILTER (exchange_rate < 0) AS "exchange_rate.between",
           count(*) FILTER (year NOT BETWEEN 1900 AND 2100) AS "year.between",
           count(*) FILTER (NOT regexp_full_match(date, '\d{4}-\d{2}-\d{2}')) AS "date.date_shape"
    FROM restaged_rates
)
SELECT 'relation' AS kind, * FROM (UNPIVOT relations ON COLUMNS(*) INTO NAME item VALUE row_count)
UNION ALL
SELECT 'check', * FROM (UNPIVOT checks ON COLUMNS(*) INTO NAME item VALUE row_count)
