-- Each stored spelling of a listed country's name.
WITH spellings AS (
    SELECT 'fx' AS feed, c.country_code, r.country_name AS raw_name, c.country_name AS listed_name
    FROM exchange_rate_raw r JOIN countries c ON c.currency_code = r.country_currency_code
    UNION ALL
    SELECT 'indicator', c.country_code, r.country_name, c.country_name FROM indicator_raw r JOIN countries c USING (country_code)
), folded AS (
    SELECT *, trim(lower(nfc_normalize(raw_name)), ' ') AS raw_fold, trim(lower(nfc_normalize(listed_name)), ' ') AS listed_fold
    FROM spellings WHERE raw_name IS NOT NULL
)
SELECT feed, country_code, raw_name, listed_name,
       CASE WHEN raw_name = listed_name THEN 'exact' WHEN raw_fold = listed_fold THEN 'folded'
            WHEN starts_with(raw_fold, listed_fold) THEN 'prefix' ELSE 'other' END AS match_kind,
       count(*) AS row_count
FROM folded GROUP BY ALL
