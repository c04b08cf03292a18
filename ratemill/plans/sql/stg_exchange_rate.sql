-- Raw rates with their country code, a three-place rate and the parts of their date.
SELECT c.country_code, r.country_name, r.country_currency_code,
       CASE WHEN regexp_full_match(r.usd_exchange_rate, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(TRY_CAST(trim(r.usd_exchange_rate) AS DECIMAL(38, 20)) AS DECIMAL(8, 3))
       END AS exchange_rate,
       r.date, year(r.real_day)::INT AS year, month(r.real_day)::INT AS month, day(r.real_day)::INT AS day
FROM (SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE) END AS real_day
      FROM exchange_rate_raw) r
LEFT JOIN countries c ON c.currency_code = r.country_currency_code
