-- Runs of at least twelve months with steps of at most half a percent.
-- uses: fx_monthly_series
WITH started AS (
    SELECT s.*, max(CASE WHEN p.rate IS NULL OR 200 * abs(s.rate - p.rate) > p.rate THEN s.month_start END)
                    OVER (PARTITION BY s.country_code ORDER BY s.month_start) AS start_month
    FROM fx_monthly_series s
    LEFT JOIN fx_monthly_series p ON p.country_code = s.country_code AND p.month_start = s.month_start - INTERVAL 1 MONTH
), spells AS (
    SELECT country_code, start_month, max(month_start) AS end_month, count(*)::INT AS months,
           min(rate) AS low_rate, max(rate) AS high_rate
    FROM started GROUP BY ALL HAVING count(*) >= 12
)
SELECT s.*, CASE WHEN n.month_start IS NULL THEN 'end_of_data'
                 WHEN n.month_start = s.end_month + INTERVAL 1 MONTH THEN 'move' ELSE 'gap' END AS ended_by
FROM spells s ASOF LEFT JOIN fx_monthly_series n ON n.country_code = s.country_code AND s.end_month < n.month_start
