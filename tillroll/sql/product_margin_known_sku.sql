-- Product margin rows with an authoritative SKU code.
SELECT * FROM product_margin WHERE prd_sku_code IS NOT NULL
