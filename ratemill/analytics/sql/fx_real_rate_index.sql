-- Prices in dollars since the start of each chain of years.
-- uses: country_year_panel
WITH chained AS (
    SELECT y.country_code, y.year, y.avg_usd_exchange_rate::DOUBLE AS rate,
           CASE WHEN y.log_change IS NOT NULL AND y.inflation > -100 THEN 1 + y.inflation / 100 END AS prices,
           max(CASE WHEN prices IS NULL THEN y.year END) OVER (PARTITION BY y.country_code ORDER BY y.year) AS base_year
    FROM country_year_panel y WHERE y.avg_usd_exchange_rate IS NOT NULL
)
SELECT country_code, year, base_year,
       100 * product(coalesce(prices, 1)) OVER chain * first_value(rate) OVER chain / rate AS real_index
FROM chained WINDOW chain AS (PARTITION BY country_code, base_year ORDER BY year)
