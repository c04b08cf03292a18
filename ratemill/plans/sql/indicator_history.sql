-- Each change of a value, with the span in which it was current.
-- uses: valid_readings
WITH loads AS (
    SELECT country_code, indicator_code, year, retrieved_at, max(indicator_value) AS indicator_value
    FROM valid_readings WHERE retrieved_at IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM loads
    QUALIFY indicator_value IS DISTINCT FROM
            lag(indicator_value) OVER (PARTITION BY country_code, indicator_code, year ORDER BY retrieved_at)
)
SELECT country_code, indicator_code, year, (row_number() OVER in_time)::INT AS version, indicator_value,
       retrieved_at AS valid_from, lead(retrieved_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY country_code, indicator_code, year ORDER BY retrieved_at)
