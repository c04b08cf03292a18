-- The last reply to each page of every country's every indicator, as far as any fetched page announces.
-- uses: opened_indicator_replies
WITH RECURSIVE replies AS (
    SELECT * FROM opened_indicator_replies
    QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code, page
                               ORDER BY fetched_at DESC, response_id DESC) = 1
), reach (country_code, indicator_code, last_page) AS (
    SELECT country_code, unnest((SELECT list(indicator_code) FROM indicators)), 1 FROM countries
    UNION
    SELECT country_code, indicator_code, pages::INT FROM reach JOIN replies USING (country_code, indicator_code)
    WHERE has_data AND page BETWEEN 1 AND last_page AND pages > last_page
), requests AS (
    SELECT country_code, indicator_code, unnest(generate_series(1, max(last_page)))::INT AS page
    FROM reach GROUP BY country_code, indicator_code
)
SELECT country_code, indicator_code, page,
       'https://stats.example/v2/countries/' || country_code || '/indicators/' || indicator_code
           || '?format=json&per_page=100' || if(page > 1, '&page=' || page, '') AS url,
       response_id, http_status,
       CASE WHEN response_id IS NULL THEN 'no_reply' WHEN doc IS NULL THEN 'failed'
            WHEN has_data THEN 'has_data' ELSE 'no_data' END AS outcome
FROM requests LEFT JOIN replies USING (country_code, indicator_code, page)
