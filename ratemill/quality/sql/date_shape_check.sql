-- How both stored date texts fit each supported format.
WITH texts AS (
    SELECT 'exchange_rate_raw' AS table_name, 'date' AS column_name, date AS text
    FROM (SELECT date FROM exchange_rate_raw UNION ALL SELECT NULL)
    UNION ALL
    SELECT 'indicator_raw', 'date_retrieved', date_retrieved FROM (SELECT date_retrieved FROM indicator_raw UNION ALL SELECT NULL)
), tried AS (
    SELECT *, unnest(['%Y-%m-%d', '%Y/%m/%d', '%Y-%m-%d %H:%M:%S']) AS date_format,
           regexp_replace(text, '[0-9]', '9', 'g') <> unnest(['9999-99-99', '9999/99/99', '9999-99-99 99:99:99']) AS fails
    FROM texts
)
SELECT table_name, column_name, date_format, count(text) AS checked_rows, count(*) FILTER (fails) AS failing_rows,
       min(text) FILTER (fails) AS first_failing
FROM tried GROUP BY ALL
