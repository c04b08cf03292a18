-- Rates over three times, or under a third of, the median of the seven months around them.
-- uses: fx_monthly_series
SELECT *, rate::DOUBLE / local_median::DOUBLE AS ratio
FROM (SELECT r.country_code, r.month_start, r.rate, count(*)::INT AS neighbours,
             median(s.rate::DOUBLE)::DECIMAL(9, 4) AS local_median
      FROM fx_monthly_series r
      JOIN fx_monthly_series s ON s.country_code = r.country_code AND abs(date_diff('month', s.month_start, r.month_start)) <= 3
      GROUP BY ALL)
WHERE neighbours >= 4 AND (rate > 3 * local_median OR 3 * rate < local_median)
