-- Lines per country and days from sale to ingestion.
SELECT country, CAST(CAST(partition_time AS DATE) - basket_sales_date AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS lines
FROM f_basket_detail
GROUP BY ALL
