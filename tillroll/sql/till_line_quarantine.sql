-- Till lines and turnover per country by whether basket lines can be built from them.
WITH judged AS (
  SELECT country, final_amt_w_disc_wo_tax AS amount,
         CASE WHEN len(string_split(prd_sku_unique_code, '_')) < 4
                OR len(string_split(prd_item_unique_code, '_')) < CASE WHEN country IN ('ES', 'PT') THEN 4 WHEN country IN ('RO', 'PL') THEN 3 WHEN country = 'HU' THEN 2 ELSE 0 END
              THEN 'bad key'
              WHEN NOT EXISTS (SELECT 1 FROM f_basket_header h WHERE h.country = d.country AND h.basket_unique_code = d.basket_unique_code) THEN 'no basket'
              ELSE 'sound' END AS outcome
  FROM f_basket_detail d
)
SELECT country, outcome, count(*) AS lines, sum(amount) AS caht FROM judged GROUP BY ALL
