-- Per country and year, the average rate and the rows of each feed once all replies have been loaded twice.
-- uses: fx_refresh, indicator_refresh
SELECT country_code, year, max(average) AS avg_usd_exchange_rate, sum(rates)::BIGINT AS rate_rows,
       sum(readings)::BIGINT AS indicator_rows
FROM (SELECT country_code, year, avg_usd_exchange_rate AS average, 0 AS rates, 0 AS readings FROM fx_refresh
      UNION ALL SELECT country_code, year, NULL, 1, 0 FROM restaged_rates
      UNION ALL SELECT country_code, year, NULL, 0, 2 FROM indicator_refresh
      UNION ALL SELECT country_code, year, NULL, 0, -1 FROM fct_indicator)
GROUP BY country_code, year
