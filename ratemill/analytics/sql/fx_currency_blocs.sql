-- Countries joined by chains of strong correlations within their region.
-- uses: fx_returns
WITH RECURSIVE moves AS (
    SELECT country_code, region_name, month_start, log_return
    FROM fx_returns JOIN countries USING (country_code) WHERE log_return IS NOT NULL
), linked AS (
    SELECT a.country_code, b.country_code AS other
    FROM moves a JOIN moves b USING (region_name, month_start) WHERE a.country_code <> b.country_code
    GROUP BY ALL
    HAVING count(*) >= 36 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
       AND corr(a.log_return, b.log_return) >= 0.9
), reached AS (
    SELECT country_code, country_code AS other FROM countries
    UNION
    SELECT r.country_code, l.other FROM reached r JOIN linked l ON l.country_code = r.other
)
SELECT country_code, min(other) AS bloc_id, count(*) AS bloc_size,
       (SELECT count(*) FROM linked l WHERE l.country_code = r.country_code) AS links
FROM reached r GROUP BY country_code
