-- Failing rows and status of the ten indicator checks.
-- uses: stg_indicator
WITH counts AS (
    SELECT count(*) - count(COLUMNS(*)) AS '\0.not_null',
           count(country_code) FILTER (country_code NOT IN (SELECT country_code FROM countries))
               AS "country_code.accepted_values",
           count(indicator_code) FILTER (indicator_code NOT IN (SELECT indicator_code FROM indicators))
               AS "indicator_code.accepted_values",
           count(*) FILTER (year NOT BETWEEN 1900 AND 2100) AS "year.between",
           (SELECT count(*) - count(DISTINCT (country_code, indicator_code, year)) FROM stg_indicator
            WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL) AS "business_key.unique"
    FROM stg_indicator
)
SELECT split_part(item, '.', 1) AS column_name, split_part(item, '.', 2) AS check_name, failing_rows,
       if(failing_rows = 0, 'pass', 'fail') AS status
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME item VALUE failing_rows)
