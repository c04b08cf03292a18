-- The averages that the merge touches, before and after it.
-- uses: fct_usd_avg, fx_refresh
SELECT n.country_code, n.year, o.avg_usd_exchange_rate AS old_avg, n.avg_usd_exchange_rate AS new_avg,
       CASE WHEN o.year IS NULL THEN 'new' WHEN old_avg IS NOT DISTINCT FROM new_avg THEN 'same' ELSE 'changed' END AS change
FROM fx_refresh n
LEFT JOIN fct_usd_avg o ON o.country_code IS NOT DISTINCT FROM n.country_code AND o.year = n.year
WHERE EXISTS (SELECT 1 FROM restaged_rates r
              WHERE r.action <> 'kept' AND r.country_code IS NOT DISTINCT FROM n.country_code AND r.year = n.year)
