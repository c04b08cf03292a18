-- Depreciation against each indicator per country and lag.
-- uses: country_year_panel
SELECT * EXCLUDE (r), if(abs(r) < 1e-12, 0, r) AS correlation
FROM (SELECT country_code, indicator_code, p.year - i.year AS lag_years, count(*)::INT AS pairs,
             CASE WHEN count(DISTINCT depreciation_pct) > 1 AND count(DISTINCT indicator_value) > 1
                  THEN corr(depreciation_pct, indicator_value) END AS r
      FROM country_year_panel p JOIN indicator_latest i USING (country_code)
      WHERE depreciation_pct IS NOT NULL AND abs(p.year - i.year) <= 2
      GROUP BY ALL HAVING count(*) >= 5)
