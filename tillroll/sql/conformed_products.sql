-- Products of the chosen markets with the authoritative SKU code, deduplicated.
SELECT DISTINCT p.sid_sku, s.id_sku, p.sid_country, p.sid_nom_cty, p.to_keep,
       p.ds_supplier_brand, p.id_supplier_holding, p.ds_supplier_holding,
       p.id_code_ean, p.id_key_ean, p.ds_ean
FROM products p
JOIN lu_sku s ON s.sid_sku = p.sid_sku
WHERE p.sid_country IN ('FR_GPS', 'FS_GPS', 'ES_GPS', 'PT_GPS', 'RO_GPS', 'PL_GPS', 'HU_GPS')
