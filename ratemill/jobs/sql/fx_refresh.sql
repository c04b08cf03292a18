-- The yearly averages after the merge.
-- uses: restaged_rates
SELECT country_code,
       (sign(total) * ((2 * abs(total) + rates) // (2 * nullif(rates, 0))) * 0.001)::DECIMAL(10, 3) AS avg_usd_exchange_rate,
       year
FROM (SELECT country_code, year, (sum(exchange_rate) * 1000)::BIGINT AS total, count(exchange_rate) AS rates
      FROM restaged_rates GROUP BY ALL)
