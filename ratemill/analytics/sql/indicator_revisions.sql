-- How far values moved from their first version to their current one.
-- uses: indicator_history
SELECT indicator_code, year, count(*) AS series, count(*) FILTER (c.version > 1) AS revised, max(c.version) AS max_versions,
       avg(abs(c.indicator_value - f.indicator_value)) AS mean_abs_revision,
       max(abs(c.indicator_value - f.indicator_value)) AS max_abs_revision
FROM indicator_history c JOIN indicator_history f USING (country_code, indicator_code, year)
WHERE c.is_current AND f.version = 1
GROUP BY ALL
