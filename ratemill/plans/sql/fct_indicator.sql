-- Every staged value without its names.
-- uses: stg_indicator
SELECT * EXCLUDE (country_name, indicator_name) FROM stg_indicator
