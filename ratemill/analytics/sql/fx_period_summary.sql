-- Open, high, low, close and median by quarter and year.
-- uses: fx_monthly_series
SELECT country_code, grain, date_trunc(grain, month_start)::DATE AS period_start, count(*)::INT AS months,
       arg_min(rate, month_start) AS open_rate, max(rate) AS high_rate, min(rate) AS low_rate,
       arg_max(rate, month_start) AS close_rate, median(rate::DOUBLE)::DECIMAL(9, 4) AS median_rate
FROM (SELECT *, unnest(['quarter', 'year']) AS grain FROM fx_monthly_series)
GROUP BY ALL
