-- One raw indicator row per observation of a reply whose observations are all sound.
-- uses: kept_observations
SELECT response_id, nullif(country_code, '') AS country_code, nullif(country_name, '') AS country_name,
       nullif(indicator_code, '') AS indicator_code, nullif(indicator_name, '') AS indicator_name,
       nullif(year, '') AS year, value, strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f') AS date_retrieved
FROM kept_observations
QUALIFY bool_and(sound) OVER (PARTITION BY response_id)
