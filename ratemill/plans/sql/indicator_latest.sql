-- The value loaded last per country, indicator and year.
-- uses: valid_readings
SELECT *, count(*) OVER (PARTITION BY country_code, indicator_code, year) AS row_count
FROM valid_readings
QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code, year
                           ORDER BY retrieved_at DESC NULLS LAST, indicator_value DESC) = 1
