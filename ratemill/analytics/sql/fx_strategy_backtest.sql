-- Long below the median signal and short above it, for one month at a time.
-- uses: fx_returns, fx_point_in_time_join, fx_spike_detection
WITH signals AS (
    SELECT 'momentum' AS strategy, country_code, month_start, yearly_change_pct AS signal FROM fx_returns
    UNION ALL SELECT 'inflation', country_code, month_start, inflation FROM fx_point_in_time_join
    UNION ALL SELECT 'unemployment', country_code, month_start, unemployment FROM fx_point_in_time_join
), positions AS (
    SELECT strategy, country_code, month_start AS opened, (month_start + INTERVAL 1 MONTH)::DATE AS closed,
           sign(median(signal) OVER (PARTITION BY strategy, month_start) - signal) AS side
    FROM signals WHERE signal IS NOT NULL
), gains AS (
    SELECT strategy, closed, side, if(a.rate IS NULL AND b.rate IS NULL, coalesce(-r.log_return, 0), 0) AS gain
    FROM positions p
    LEFT JOIN fx_returns r ON r.country_code = p.country_code AND r.month_start = closed
    LEFT JOIN fx_spike_detection a ON a.country_code = p.country_code AND a.month_start = opened
    LEFT JOIN fx_spike_detection b ON b.country_code = p.country_code AND b.month_start = closed
    WHERE closed <= (SELECT max(month_start) FROM fx_returns)
), months AS (
    SELECT strategy, closed, count(*) FILTER (side > 0) AS longs, count(*) FILTER (side < 0) AS shorts,
           avg(gain) FILTER (side > 0) - avg(gain) FILTER (side < 0) AS earned
    FROM gains GROUP BY strategy, closed HAVING longs > 0 AND shorts > 0
), totals AS (
    SELECT *, greatest(max(total) OVER (PARTITION BY strategy ORDER BY closed), 0) - total AS lost
    FROM (SELECT *, sum(earned) OVER (PARTITION BY strategy ORDER BY closed) AS total FROM months)
)
SELECT strategy, closed AS month_start, longs, shorts, if(abs(earned) < 1e-12, 0, earned) AS strategy_return,
       if(abs(total) < 1e-12, 0, total) AS cumulative_return, if(lost < 1e-12, 0, lost) AS drawdown
FROM totals
