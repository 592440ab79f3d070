-- Pipe-joined distinct department labels and codes per SKU and barcode.
SELECT s.sid_sku, s.sid_ean,
       string_agg(DISTINCT d.ds_activity_department, '|' ORDER BY d.ds_activity_department)
           AS ds_activity_department,
       string_agg(DISTINCT CAST(d.id_activity_department AS VARCHAR), '|'
                  ORDER BY CAST(d.id_activity_department AS VARCHAR)) AS id_activity_department
FROM monthly_sales s
JOIN suppliers d ON d.sid_activity_department = s.sid_activity_department
GROUP BY s.sid_sku, s.sid_ean
