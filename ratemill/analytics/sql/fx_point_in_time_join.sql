-- Each monthly rate with the most recent year's versions that were in force when the month began.
-- uses: fx_monthly_series, indicator_history
SELECT s.country_code, s.month_start, s.rate,
       max(h.year) FILTER (indicator_code = 'NY.GDP.MKTP.CD') AS gdp_year,
       arg_max(indicator_value, h.year) FILTER (indicator_code = 'NY.GDP.MKTP.CD') AS gdp,
       max(h.year) FILTER (indicator_code = 'SL.UEM.TOTL.ZS') AS unemployment_year,
       arg_max(indicator_value, h.year) FILTER (indicator_code = 'SL.UEM.TOTL.ZS') AS unemployment,
       max(h.year) FILTER (indicator_code = 'FP.CPI.TOTL.ZG') AS inflation_year,
       arg_max(indicator_value, h.year) FILTER (indicator_code = 'FP.CPI.TOTL.ZG') AS inflation
FROM fx_monthly_series s
LEFT JOIN indicator_history h
  ON h.country_code = s.country_code AND h.valid_from <= s.month_start AND coalesce(h.valid_to, 'infinity') > s.month_start
GROUP BY ALL
