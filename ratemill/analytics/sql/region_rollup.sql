-- Panel totals by region and year, with subtotals.
-- uses: country_year_panel
SELECT ['region_year', 'region', 'year', 'total'][1 + grouping(region_name, year)] AS level, region_name, year,
       count(DISTINCT country_code) AS country_count, sum(gdp) AS total_gdp,
       sum(gdp * inflation) FILTER (gdp > 0) / sum(gdp) FILTER (gdp > 0 AND inflation IS NOT NULL) AS weighted_inflation,
       median(depreciation_pct::DOUBLE) AS median_depreciation_pct
FROM country_year_panel GROUP BY CUBE (region_name, year) HAVING count(*) > 0
