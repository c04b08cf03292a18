-- Announced pages that a fetch did not receive.
-- uses: opened_indicator_replies
WITH fetches AS (
    SELECT request_id, country_code, indicator_code, max(pages) AS pages_expected, list(page) AS received
    FROM opened_indicator_replies WHERE has_data AND pages BETWEEN 1 AND 10000 GROUP BY ALL
)
SELECT request_id, country_code, indicator_code, pages_expected, (pages_expected - len(lacking))::INT AS pages_received,
       coalesce(array_to_string(lacking, ','), '') AS missing_pages, len(lacking) = 0 AS complete
FROM (SELECT *, list_filter(generate_series(1, pages_expected), lambda page: NOT list_contains(received, page)) AS lacking
      FROM fetches)
