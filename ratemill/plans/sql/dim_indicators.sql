-- Each combination of code and name in the indicator data.
SELECT DISTINCT indicator_code, indicator_name FROM indicator_raw
