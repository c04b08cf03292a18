-- The newest value of each key among stored and fetched rows.
-- uses: indicator_latest, indicator_flatten
WITH candidates AS (
    SELECT * EXCLUDE (row_count), NULL::BIGINT AS response_id FROM indicator_latest
    UNION ALL
    SELECT country_code, indicator_code, TRY_CAST(year AS INT), value, date_retrieved::TIMESTAMP, response_id
    FROM indicator_flatten
    WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL
      AND regexp_full_match(year, ' *\d{1,9} *') AND TRY_CAST(year AS INT) BETWEEN 1900 AND 2100
)
SELECT *, CASE WHEN response_id IS NULL THEN 'kept'
               WHEN bool_or(response_id IS NULL) OVER (PARTITION BY country_code, indicator_code, year) THEN 'updated'
               ELSE 'inserted' END AS action
FROM candidates
QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code, year
                           ORDER BY retrieved_at DESC NULLS LAST, indicator_value DESC, response_id DESC NULLS FIRST) = 1
