-- Spearman correlation of depreciation and each indicator across countries.
-- uses: country_year_panel
WITH ranks AS (
    SELECT indicator_code, year,
           rank() OVER (PARTITION BY indicator_code, year ORDER BY depreciation_pct)
               + (count(*) OVER (PARTITION BY indicator_code, year, depreciation_pct) - 1) / 2 AS x,
           rank() OVER (PARTITION BY indicator_code, year ORDER BY indicator_value)
               + (count(*) OVER (PARTITION BY indicator_code, year, indicator_value) - 1) / 2 AS y
    FROM country_year_panel JOIN indicator_latest USING (country_code, year) WHERE depreciation_pct IS NOT NULL
)
SELECT indicator_code, year, count(*) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN if(abs(corr(x, y)) < 1e-12, 0, corr(x, y)) END AS rank_correlation
FROM ranks GROUP BY ALL HAVING count(*) >= 5
