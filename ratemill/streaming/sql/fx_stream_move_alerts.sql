-- Moves of ten percent or more between the last fetched rates of consecutive months.
-- uses: last_fetched_rates
WITH rates AS (
    SELECT country_currency_code AS currency_code, date::DATE AS month_start,
           TRY_CAST(TRY_CAST(trim(usd_exchange_rate) AS DECIMAL(38, 20)) AS DECIMAL(8, 3)) AS rate
    FROM last_fetched_rates WHERE usd_rate IS NOT NULL
)
SELECT r.currency_code, r.month_start, p.rate AS previous_rate, r.rate,
       100 * (r.rate - p.rate)::DOUBLE / p.rate::DOUBLE AS change_pct
FROM rates r JOIN rates p ON p.currency_code = r.currency_code AND p.month_start = r.month_start - INTERVAL 1 MONTH
WHERE r.rate > 0 AND p.rate > 0 AND 10 * abs(r.rate - p.rate) >= p.rate
