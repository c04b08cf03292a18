-- The greatest loss over all peaks and later troughs.
-- uses: fx_monthly_series
WITH worst AS (
    SELECT p.country_code, 1 - (p.rate * 1000)::DOUBLE / (t.rate * 1000)::DOUBLE AS max_drawdown,
           p.month_start AS peak_month, t.month_start AS trough_month, p.rate AS peak_rate
    FROM fx_monthly_series p JOIN fx_monthly_series t ON t.country_code = p.country_code AND t.month_start >= p.month_start
    QUALIFY row_number() OVER (PARTITION BY p.country_code ORDER BY max_drawdown DESC, trough_month, peak_month) = 1
)
SELECT * EXCLUDE (peak_rate),
       (SELECT min(s.month_start) FROM fx_monthly_series s
        WHERE s.country_code = w.country_code AND s.month_start > w.trough_month AND s.rate <= w.peak_rate
          AND w.max_drawdown > 0) AS recovery_month
FROM worst w
