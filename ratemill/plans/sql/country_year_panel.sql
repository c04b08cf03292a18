-- The yearly average rate beside the three main indicators.
-- uses: fct_usd_avg, indicator_latest
WITH rates AS (
    SELECT * FROM fct_usd_avg WHERE avg_usd_exchange_rate > 0 AND year BETWEEN 1900 AND 2100
), measures AS (
    SELECT country_code, year,
           max(indicator_value) FILTER (indicator_code = 'NY.GDP.MKTP.CD') AS gdp,
           max(indicator_value) FILTER (indicator_code = 'SL.UEM.TOTL.ZS') AS unemployment,
           max(indicator_value) FILTER (indicator_code = 'FP.CPI.TOTL.ZG') AS inflation
    FROM indicator_latest GROUP BY ALL HAVING coalesce(gdp, unemployment, inflation) IS NOT NULL
), joined AS (
    SELECT *, (avg_usd_exchange_rate * 1000)::BIGINT AS mills FROM rates FULL JOIN measures USING (country_code, year)
)
SELECT y.country_code, y.year, c.country_name, c.region_name, y.avg_usd_exchange_rate,
       (sign(y.mills - p.mills) * ((2000000 * abs(y.mills - p.mills) + p.mills) // (2 * p.mills)) * 0.0001)::DECIMAL(16, 4)
           AS depreciation_pct,
       100 * ln(y.mills / p.mills) AS log_change, y.gdp, y.unemployment, y.inflation,
       CASE WHEN y.gdp > 0 AND p.gdp > 0 THEN 100 * (y.gdp - p.gdp) / p.gdp END AS gdp_growth_pct,
       y.gdp * y.avg_usd_exchange_rate AS gdp_local
FROM joined y
JOIN countries c ON c.country_code = y.country_code
LEFT JOIN joined p ON p.country_code = y.country_code AND p.year = y.year - 1
