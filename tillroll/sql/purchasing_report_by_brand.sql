-- The purchasing report in brand order (compared as a bag of rows).
SELECT * FROM purchasing_report ORDER BY ds_supplier_brand
