-- One positive rate per listed country and month.
-- uses: stg_exchange_rate
SELECT country_code, country_currency_code AS currency_code, make_date(year, month, 1) AS month_start,
       first(exchange_rate ORDER BY day DESC, exchange_rate DESC) AS rate, count(*) AS candidates
FROM stg_exchange_rate
WHERE country_code IS NOT NULL AND year BETWEEN 1900 AND 2100 AND exchange_rate > 0
GROUP BY ALL
