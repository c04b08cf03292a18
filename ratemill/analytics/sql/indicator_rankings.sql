-- Ranks of listed countries per indicator and year.
-- uses: indicator_latest
WITH ranks AS (
    SELECT country_code, indicator_code, year, indicator_value, count(*) OVER (PARTITION BY indicator_code, year) AS ranked,
           rank() OVER (PARTITION BY indicator_code, year ORDER BY indicator_value DESC) AS value_rank,
           CASE WHEN ranked > 1 THEN percent_rank() OVER (PARTITION BY indicator_code, year ORDER BY indicator_value) END
               AS percentile
    FROM indicator_latest SEMI JOIN countries USING (country_code)
)
SELECT r.*, p.value_rank AS previous_rank
FROM ranks r LEFT JOIN ranks p ON p.country_code = r.country_code AND p.indicator_code = r.indicator_code AND p.year = r.year - 1
