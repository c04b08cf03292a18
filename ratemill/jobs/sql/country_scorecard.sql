-- Each listed country's newest rate, averages and main indicators, from the raw tables as they are.
-- uses: fx_returns, fx_stream_yearly_avg, indicator_stream_latest
SELECT c.country_code, month_start, rate, yearly_change_pct, this.avg_usd_exchange_rate AS year_avg,
       earlier.avg_usd_exchange_rate AS previous_year_avg,
       (SELECT coalesce(sum(a.rate_count), 0)::BIGINT FROM fx_stream_yearly_avg a
        WHERE a.country_code = c.country_code) AS rate_count,
       g.year AS gdp_year, g.indicator_value AS gdp, u.year AS unemployment_year, u.indicator_value AS unemployment,
       i.year AS inflation_year, i.indicator_value AS inflation
FROM countries c
LEFT JOIN (FROM fx_returns QUALIFY month_start = max(month_start) OVER (PARTITION BY country_code)) r
       ON r.country_code = c.country_code
LEFT JOIN fx_stream_yearly_avg this ON this.country_code = c.country_code AND this.year = year(month_start)
LEFT JOIN fx_stream_yearly_avg earlier ON earlier.country_code = c.country_code AND earlier.year = year(month_start) - 1
LEFT JOIN indicator_stream_latest g ON g.country_code = c.country_code AND g.indicator_code = 'NY.GDP.MKTP.CD'
LEFT JOIN indicator_stream_latest u ON u.country_code = c.country_code AND u.indicator_code = 'SL.UEM.TOTL.ZS'
LEFT JOIN indicator_stream_latest i ON i.country_code = c.country_code AND i.indicator_code = 'FP.CPI.TOTL.ZG'
