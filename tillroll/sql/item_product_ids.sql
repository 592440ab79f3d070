-- Product id of each distinct basket item key.
SELECT country, prd_item_unique_code,
       CASE WHEN country IN ('ES', 'PT') THEN lpad(string_split(prd_item_unique_code, '_')[4], 14, '0')
            WHEN country IN ('RO', 'PL') THEN lpad(string_split(prd_item_unique_code, '_')[3], 14, '0')
            WHEN country = 'HU' THEN lpad(string_split(prd_item_unique_code, '_')[2], 14, '0')
       END AS product_id
FROM (SELECT DISTINCT country, prd_item_unique_code FROM f_basket_detail)
