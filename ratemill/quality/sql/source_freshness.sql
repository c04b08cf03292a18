-- How far each country trails the newest rate and the newest indicator load.
-- uses: fx_monthly_series, indicator_latest
SELECT *, coalesce(months_behind > 0, true) AS rates_stale, coalesce(days_behind > 365, true) AS indicators_stale
FROM (SELECT country_code, last_rate_month,
             date_diff('month', last_rate_month, (SELECT max(month_start) FROM fx_monthly_series))::INT AS months_behind,
             last_indicator_load,
             ((SELECT max(retrieved_at) FROM indicator_latest)::DATE - last_indicator_load::DATE)::INT AS days_behind
      FROM countries
      LEFT JOIN (SELECT country_code, max(month_start) AS last_rate_month FROM fx_monthly_series GROUP BY ALL)
      USING (country_code)
      LEFT JOIN (SELECT country_code, max(retrieved_at) AS last_indicator_load FROM indicator_latest GROUP BY ALL)
      USING (country_code))
