-- Cleaned FX rates.
WITH fx AS (SELECT rate_date, trim(currency, ' ' || chr(9) || chr(13) || chr(10)) AS currency, rate_to_usd FROM fx_rates_daily)
SELECT * FROM fx
