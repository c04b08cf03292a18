-- Change over exactly one year and compound growth over exactly five.
-- uses: indicator_latest
SELECT v.country_code, v.indicator_code, v.year, v.indicator_value, v.indicator_value - p.indicator_value AS change,
       100 * change / nullif(abs(p.indicator_value), 0) AS growth_pct,
       CASE WHEN v.indicator_value > 0 AND f.indicator_value > 0
            THEN 100 * (pow(v.indicator_value / f.indicator_value, 0.2) - 1) END AS compound_growth_pct
FROM indicator_latest v
LEFT JOIN indicator_latest p ON p.country_code = v.country_code AND p.indicator_code = v.indicator_code AND p.year = v.year - 1
LEFT JOIN indicator_latest f ON f.country_code = v.country_code AND f.indicator_code = v.indicator_code AND f.year = v.year - 5
