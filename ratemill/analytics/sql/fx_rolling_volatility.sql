-- Mean rate and volatility over twelve calendar months.
-- uses: fx_returns
SELECT r.country_code, r.month_start, avg(s.rate)::DOUBLE AS moving_avg, count(s.log_return)::INT AS return_count,
       CASE WHEN return_count >= 6 THEN stddev_samp(s.log_return) * sqrt(12) END AS volatility
FROM fx_returns r
JOIN fx_returns s ON s.country_code = r.country_code AND date_diff('month', s.month_start, r.month_start) BETWEEN 0 AND 11
GROUP BY r.country_code, r.month_start
