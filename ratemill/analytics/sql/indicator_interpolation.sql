-- Every year of a series' span, with straight lines across its holes.
-- uses: indicator_latest
SELECT country_code, indicator_code, year, if(interpolated AND abs(value) < 1e-12, 0, value) AS indicator_value, interpolated
FROM (SELECT y.*, a.year < y.year AS interpolated,
             if(interpolated,
                (a.indicator_value * (b.year - y.year) + b.indicator_value * (y.year - a.year)) / (b.year - a.year),
                a.indicator_value) AS value
      FROM (SELECT country_code, indicator_code, unnest(generate_series(min(year), max(year)))::INT AS year
            FROM indicator_latest GROUP BY country_code, indicator_code) y
      ASOF JOIN indicator_latest a ON a.country_code = y.country_code AND a.indicator_code = y.indicator_code AND y.year >= a.year
      ASOF JOIN indicator_latest b ON b.country_code = y.country_code AND b.indicator_code = y.indicator_code AND y.year <= b.year)
