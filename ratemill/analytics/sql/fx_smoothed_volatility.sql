-- Exponentially weighted volatility, by running the recursion over all returns so far.
-- uses: fx_returns
SELECT country_code, month_start, len(squares)::INT AS return_number,
       sqrt(12 * list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square)) AS volatility
FROM (SELECT *, list(log_return * log_return) OVER (PARTITION BY country_code ORDER BY month_start) AS squares
      FROM fx_returns WHERE log_return IS NOT NULL)
