-- The indicator facts after the fetched observations are appended.
-- uses: fct_indicator, indicator_flatten
SELECT * FROM fct_indicator
UNION ALL
SELECT country_code, indicator_code, CASE WHEN regexp_full_match(year, ' *\d{1,9} *') THEN TRY_CAST(year AS INT) END, value
FROM indicator_flatten
