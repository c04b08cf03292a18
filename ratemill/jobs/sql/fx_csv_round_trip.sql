-- The raw rates with null for empty text.
SELECT nullif(COLUMNS(*), '') AS '\0' FROM exchange_rate_raw
