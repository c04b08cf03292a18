-- Staged rates, each with a map from every check to whether the row fails it.
-- uses: stg_exchange_rate
SELECT *, MAP {
    'country_code.not_null': country_code IS NULL,
    'country_name.not_null': country_name IS NULL,
    'country_currency_code.not_null': country_currency_code IS NULL,
    'exchange_rate.not_null': exchange_rate IS NULL,
    'date.not_null': date IS NULL,
    'year.not_null': year IS NULL,
    'month.not_null': month IS NULL,
    'day.not_null': day IS NULL,
    'country_code.accepted_values':
        country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM countries),
    'country_name.accepted_values':
        country_name IS NOT NULL AND country_name NOT IN (SELECT country_name FROM countries),
    'country_currency_code.accepted_values':
        country_currency_code IS NOT NULL AND country_currency_code NOT IN (SELECT currency_code FROM countries),
    'exchange_rate.between': exchange_rate < 0,
    'year.between': year NOT BETWEEN 1900 AND 2100,
    'month.between': month NOT BETWEEN 1 AND 12,
    'day.between': day NOT BETWEEN 1 AND 31,
    'date.date_shape': NOT regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
} AS fails
FROM stg_exchange_rate
