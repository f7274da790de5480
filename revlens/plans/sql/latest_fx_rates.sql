-- Latest rate per currency on or before the date.
WITH fx AS (SELECT rate_date, trim(currency, ' ' || chr(9) || chr(13) || chr(10)) AS currency, rate_to_usd FROM fx_rates_daily)
SELECT currency, max(rate_date) AS observed_date, arg_max(rate_to_usd, rate_date) AS rate_to_usd,
       CAST(datediff('day', max(rate_date), DATE '2026-06-30') AS INTEGER) AS stale_days
FROM fx WHERE rate_date <= DATE '2026-06-30' GROUP BY currency
