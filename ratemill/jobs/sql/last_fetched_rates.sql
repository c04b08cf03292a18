-- Per currency and month, the rate of the reply that was fetched last.
-- uses: fx_flatten
SELECT f.* FROM fx_flatten f JOIN opened_rate_replies r USING (response_id)
QUALIFY row_number() OVER (PARTITION BY country_currency_code, date ORDER BY r.fetched_at DESC, response_id DESC) = 1
