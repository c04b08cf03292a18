-- Every month of a country's span with the last rate at or before it.
-- uses: fx_monthly_series
SELECT m.country_code, m.month_start, s.rate, s.month_start AS source_month,
       date_diff('month', s.month_start, m.month_start)::INT AS months_carried
FROM (SELECT country_code, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
      FROM fx_monthly_series GROUP BY country_code) m
ASOF JOIN fx_monthly_series s ON s.country_code = m.country_code AND m.month_start >= s.month_start
