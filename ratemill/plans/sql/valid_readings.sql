-- Raw indicator rows with both codes, a plausible year and a finite value.
SELECT country_code, indicator_code, TRY_CAST(year AS INT) AS year, value AS indicator_value,
       CASE WHEN regexp_full_match(date_retrieved, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN TRY_CAST(date_retrieved AS TIMESTAMP) END AS retrieved_at
FROM indicator_raw r
WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND isfinite(value)
  AND regexp_full_match(r.year, ' *\d{1,9} *') AND TRY_CAST(r.year AS INT) BETWEEN 1900 AND 2100
