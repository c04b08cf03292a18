-- Runs of expected months without a rate.
-- uses: fx_monthly_series
WITH bounds AS (
    SELECT min(month_start) AS earliest, max(month_start) AS horizon FROM fx_monthly_series
), expected AS (
    SELECT c.country_code, c.currency_code,
           unnest(generate_series(coalesce(s.begins, (SELECT earliest FROM bounds)), (SELECT horizon FROM bounds),
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM countries c
    LEFT JOIN (SELECT country_code, min(month_start) AS begins FROM fx_monthly_series GROUP BY ALL) s USING (country_code)
), lacking AS (
    SELECT *, 12 * year(month_start) + month(month_start)
              - row_number() OVER (PARTITION BY country_code ORDER BY month_start) AS run
    FROM expected ANTI JOIN fx_monthly_series USING (country_code, month_start)
)
SELECT country_code, currency_code, min(month_start) AS gap_start, max(month_start) AS gap_end, count(*)::INT AS months,
       max(month_start) = (SELECT horizon FROM bounds) AS open_ended
FROM lacking GROUP BY country_code, currency_code, run
