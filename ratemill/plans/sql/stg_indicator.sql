-- Raw indicators with a normalised country name and a typed year.
SELECT country_code,
       CASE WHEN starts_with(country_name, 'Egypt') THEN 'Egypt' ELSE country_name END AS country_name,
       indicator_code, indicator_name,
       CASE WHEN regexp_full_match(year, ' *\d{1,9} *') THEN TRY_CAST(year AS INT) END AS year,
       value AS indicator_value
FROM indicator_raw
