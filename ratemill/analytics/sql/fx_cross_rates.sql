-- Each currency per unit of each home currency.
-- uses: fx_monthly_series
SELECT month_start, b.currency_code AS base_currency, q.currency_code AS quote_currency,
       q.rate::DOUBLE / b.rate::DOUBLE AS cross_rate
FROM fx_monthly_series b JOIN fx_monthly_series q USING (month_start)
WHERE b.currency_code IN ('EGP', 'SAR', 'AED', 'QAR', 'KWD') AND q.currency_code <> b.currency_code
