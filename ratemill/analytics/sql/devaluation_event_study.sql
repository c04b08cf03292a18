-- Macro measures in the years around a depreciation of 15% or more.
-- uses: country_year_panel
WITH around AS (
    SELECT p.year - e.year AS offset_years, p.inflation, p.unemployment, p.gdp_growth_pct
    FROM country_year_panel e JOIN country_year_panel p USING (country_code)
    WHERE e.depreciation_pct >= 15 AND abs(p.year - e.year) <= 3
)
SELECT measure, offset_years, count(*) AS events, avg(value) AS mean_value, median(value) AS median_value
FROM (UNPIVOT around ON inflation, unemployment, gdp_growth_pct INTO NAME measure VALUE value)
GROUP BY ALL
