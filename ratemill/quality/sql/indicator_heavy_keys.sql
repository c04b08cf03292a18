-- Codes on at least one percent of the raw indicator rows.
SELECT column_name, code, count(*) AS estimated_rows
FROM (UNPIVOT (SELECT country_code, indicator_code FROM indicator_raw) ON COLUMNS(*) INTO NAME column_name VALUE code)
GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM indicator_raw)
