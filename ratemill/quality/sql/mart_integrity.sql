-- Keys that repeat in a dimension, or that only one side of the star has.
-- uses: dim_countries, dim_indicators, fct_indicator
SELECT * FROM (
    SELECT 'repeated_country' AS problem, country_code AS code, count(*) AS row_count
    FROM dim_countries GROUP BY ALL HAVING count(*) > 1
    UNION ALL
    SELECT 'repeated_indicator', indicator_code, count(*) FROM dim_indicators GROUP BY ALL HAVING count(*) > 1
    UNION ALL
    SELECT 'orphan_country', country_code, count(*) FROM fct_indicator ANTI JOIN dim_countries USING (country_code) GROUP BY ALL
    UNION ALL
    SELECT 'unused_country', country_code, count(*) FROM dim_countries ANTI JOIN fct_indicator USING (country_code) GROUP BY ALL
) WHERE code IS NOT NULL
