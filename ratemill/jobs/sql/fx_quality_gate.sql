-- Yearly averages of the rates that fail no check.
-- uses: checked_rates
SELECT country_code, (((2 * total + passed_rows) // (2 * passed_rows)) * 0.001)::DECIMAL(10, 3) AS avg_usd_exchange_rate,
       year, passed_rows, quarantined_rows
FROM (SELECT country_code, year, (sum(exchange_rate) FILTER (passed) * 1000)::BIGINT AS total,
             count(*) FILTER (passed) AS passed_rows, count(*) FILTER (NOT passed) AS quarantined_rows
      FROM (SELECT *, NOT list_contains(map_values(fails), true) AS passed FROM checked_rates)
      GROUP BY ALL HAVING passed_rows > 0)
