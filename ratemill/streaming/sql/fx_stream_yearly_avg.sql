-- The yearly averages with the rows and rates behind each.
-- uses: fct_usd_avg
SELECT a.*, count(*) AS row_count, count(s.exchange_rate) AS rate_count
FROM fct_usd_avg a
JOIN stg_exchange_rate s ON s.country_code IS NOT DISTINCT FROM a.country_code AND s.year IS NOT DISTINCT FROM a.year
GROUP BY ALL
