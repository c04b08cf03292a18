-- Failing rows and status of the sixteen rate checks.
-- uses: fx_quality_violations
WITH checks AS (
    SELECT column_name, unnest(['not_null', other]) AS check_name
    FROM (VALUES ('country_code', 'accepted_values'), ('country_name', 'accepted_values'),
                 ('country_currency_code', 'accepted_values'), ('exchange_rate', 'between'), ('date', 'date_shape'),
                 ('year', 'between'), ('month', 'between'), ('day', 'between')) AS declared(column_name, other)
)
SELECT column_name, check_name, count(v.check_name) AS failing_rows, if(failing_rows = 0, 'pass', 'fail') AS status
FROM checks LEFT JOIN fx_quality_violations v USING (column_name, check_name)
GROUP BY column_name, check_name
