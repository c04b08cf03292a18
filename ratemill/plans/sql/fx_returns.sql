-- Changes of the rate over exactly one and twelve months.
-- uses: fx_monthly_series
SELECT s.country_code, s.month_start, s.rate,
       100 * (s.rate - p.rate)::DOUBLE / p.rate::DOUBLE AS monthly_change_pct,
       ln((s.rate * 1000)::DOUBLE / (p.rate * 1000)::DOUBLE) AS log_return,
       100 * (s.rate - q.rate)::DOUBLE / q.rate::DOUBLE AS yearly_change_pct
FROM fx_monthly_series s
LEFT JOIN fx_monthly_series p ON p.country_code = s.country_code AND p.month_start = s.month_start - INTERVAL 1 MONTH
LEFT JOIN fx_monthly_series q ON q.country_code = s.country_code AND q.month_start = s.month_start - INTERVAL 1 YEAR
