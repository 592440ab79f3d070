-- Month and currency pairs with more than one rate row.
SELECT id_month, id_currency, CAST(count(*) AS BIGINT) AS rate_rows,
       min(f_exchange_rat_eur) AS min_rate, max(f_exchange_rat_eur) AS max_rate
FROM exchange_rates
GROUP BY id_month, id_currency
HAVING count(*) >= 2
