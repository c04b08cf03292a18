-- Observations that have a value, and whether each is sound.
-- uses: opened_indicator_replies
SELECT response_id, fetched_at, o ->> '$.countryiso3code' AS country_code, o ->> '$.country.value' AS country_name,
       o ->> '$.indicator.id' AS indicator_code, o ->> '$.indicator.value' AS indicator_name, o ->> '$.date' AS year,
       CASE WHEN regexp_full_match(o ->> '$.value', '[0-9eE.+ -]+') THEN TRY_CAST(o ->> '$.value' AS DOUBLE) END AS value,
       coalesce(isfinite(value), false)
           AND (country_code || country_name || indicator_code || indicator_name || year) IS NOT NULL AS sound
FROM (SELECT response_id, fetched_at, unnest(json_extract(doc, '$[1][*]')) AS o FROM opened_indicator_replies WHERE has_data)
WHERE (o ->> '$.value') IS NOT NULL
