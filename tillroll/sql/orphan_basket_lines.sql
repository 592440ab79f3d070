-- Lines ingested since 2021 whose basket has no header.
SELECT d.country, d.basket_unique_code, CAST(count(*) AS BIGINT) AS lines,
       sum(d.final_amt_w_disc_wo_tax) AS caht
FROM f_basket_detail d
WHERE CAST(d.partition_time AS DATE) >= DATE '2021-01-01'
  AND NOT EXISTS (SELECT 1 FROM f_basket_header h
                  WHERE h.country = d.country AND h.basket_unique_code = d.basket_unique_code)
GROUP BY d.country, d.basket_unique_code
