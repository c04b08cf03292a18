-- Each staged rate once per check that it fails.
-- uses: checked_rates
SELECT split_part(outcome.key, '.', 1) AS column_name, split_part(outcome.key, '.', 2) AS check_name, * EXCLUDE (outcome)
FROM (SELECT * EXCLUDE (fails), unnest(map_entries(fails)) AS outcome FROM checked_rates)
WHERE outcome.value
