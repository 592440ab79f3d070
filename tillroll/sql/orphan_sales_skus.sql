-- Sales since 2021 whose SKU has no kept, conformed product.
SELECT s.sid_country, s.sid_sku, CAST(count(*) AS BIGINT) AS sales_rows,
       sum(s.f_sal_amt_wo_tax) AS turnover
FROM monthly_sales s
WHERE s.id_month_sld >= 202101
  AND NOT EXISTS (
    SELECT 1 FROM products p JOIN lu_sku l ON l.sid_sku = p.sid_sku
    WHERE p.sid_sku = s.sid_sku AND p.to_keep IS TRUE
      AND p.sid_country IN ('FR_GPS', 'FS_GPS', 'ES_GPS', 'PT_GPS', 'RO_GPS', 'PL_GPS', 'HU_GPS'))
GROUP BY s.sid_country, s.sid_sku
