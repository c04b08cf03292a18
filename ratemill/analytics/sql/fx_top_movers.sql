-- The ten largest yearly moves in each direction.
-- uses: country_year_panel
SELECT year, if(depreciation_pct > 0, 'weakened', 'strengthened') AS direction,
       (row_number() OVER (PARTITION BY year, direction ORDER BY abs(depreciation_pct) DESC, country_code))::INT AS position,
       country_code, depreciation_pct
FROM country_year_panel WHERE depreciation_pct <> 0
QUALIFY position <= 10
