-- Listed countries that report each listed indicator, for every year in the reported span.
-- uses: indicator_latest
WITH reported AS (
    SELECT * FROM indicator_latest SEMI JOIN countries USING (country_code) SEMI JOIN indicators USING (indicator_code)
), expected AS (
    SELECT indicator_code, unnest((SELECT generate_series(min(year), max(year)) FROM reported))::INT AS year FROM indicators
)
SELECT indicator_code, year, count(country_code) AS reporting,
       (SELECT count(*) FROM countries) - count(country_code) AS missing,
       count(country_code) / (SELECT count(*) FROM countries) AS coverage
FROM expected LEFT JOIN reported USING (indicator_code, year)
GROUP BY indicator_code, year
