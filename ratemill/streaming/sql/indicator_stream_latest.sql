-- The current value of each series' most recent year.
-- uses: indicator_latest
SELECT * EXCLUDE (row_count) FROM indicator_latest
QUALIFY year = max(year) OVER (PARTITION BY country_code, indicator_code)
