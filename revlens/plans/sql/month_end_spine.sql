-- Month-ends with the number of priced currencies.
WITH fx AS (SELECT rate_date, trim(currency, ' ' || chr(9) || chr(13) || chr(10)) AS currency, rate_to_usd FROM fx_rates_daily),
spine AS (
  SELECT last_day(m)::DATE AS month_end
  FROM (SELECT unnest(generate_series(DATE '2025-06-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS m))
SELECT s.month_end, CAST(count(DISTINCT f.currency) AS BIGINT) AS currencies_with_rate FROM spine s LEFT JOIN fx f ON f.rate_date = s.month_end GROUP BY s.month_end
