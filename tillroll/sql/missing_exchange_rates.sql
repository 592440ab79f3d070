-- Markets and months since 2021 whose sales find no euro rate.
WITH s AS (
  SELECT sid_country, id_month_sld, f_sal_amt_wo_tax,
         CASE sid_country WHEN 'RO_GPS' THEN 'RON' WHEN 'PL_GPS' THEN 'PLN' WHEN 'HU_GPS' THEN 'HUF'
                          WHEN 'RU_GPS' THEN 'RUB' WHEN 'RS_GPS' THEN 'RUB' WHEN 'UA_GPS' THEN 'UAH' END AS currency
  FROM monthly_sales
  WHERE id_month_sld >= 202101
    AND sid_country IN ('RO_GPS', 'PL_GPS', 'HU_GPS', 'RU_GPS', 'RS_GPS', 'UA_GPS')
)
SELECT sid_country, id_month_sld, currency, CAST(count(*) AS BIGINT) AS sales_rows,
       sum(f_sal_amt_wo_tax) AS turnover
FROM s
WHERE NOT EXISTS (SELECT 1 FROM exchange_rates r
                  WHERE r.id_currency = s.currency AND TRY_CAST(r.id_month AS BIGINT) = s.id_month_sld)
GROUP BY ALL
