-- The eight relations of a warehouse.
-- uses: fct_usd_avg, fct_indicator, dim_countries, dim_indicators
SELECT * FROM (VALUES
    ('raw', 'exchange_rate_raw', 'table', (SELECT count(*) FROM exchange_rate_raw),
     'country_name,country_currency_code,usd_exchange_rate,date_timestamp,date,source'),
    ('raw', 'indicator_raw', 'table', (SELECT count(*) FROM indicator_raw),
     'country_code,country_name,indicator_code,indicator_name,year,value,date_retrieved'),
    ('staging', 'stg_exchange_rate', 'view', (SELECT count(*) FROM stg_exchange_rate),
     'country_code,country_name,country_currency_code,exchange_rate,date,year,month,day'),
    ('staging', 'stg_indicator', 'view', (SELECT count(*) FROM stg_indicator),
     'country_code,country_name,indicator_code,indicator_name,year,indicator_value'),
    ('marts', 'fct_usd_avg', 'table', (SELECT count(*) FROM fct_usd_avg), 'country_code,avg_usd_exchange_rate,year'),
    ('marts', 'fct_indicator', 'table', (SELECT count(*) FROM fct_indicator),
     'country_code,indicator_code,year,indicator_value'),
    ('marts', 'dim_countries', 'table', (SELECT count(*) FROM dim_countries),
     'country_code,country_name,country_currency_code'),
    ('marts', 'dim_indicators', 'table', (SELECT count(*) FROM dim_indicators), 'indicator_code,indicator_name')
) AS relations(layer, relation, kind, row_count, column_names)
