-- Share of customers of each segment who are still away some days after a purchase.
WITH bought AS (
  SELECT DISTINCT country, client_id, transaction_date AS day FROM basket_lines
  WHERE client_id <> '-1' AND transaction_date <= DATE '2022-12-31'
), waits AS (
  SELECT a.country, a.client_id, a.day, (SELECT min(b.day) FROM bought b WHERE b.country = a.country AND b.client_id = a.client_id AND b.day > a.day) AS next_day
  FROM bought a
), segment_waits AS (
  SELECT DISTINCT w.country, g.segmentation_desc, g.segment_desc, w.client_id, w.day,
         coalesce(w.next_day, DATE '2022-12-31') - w.day AS days, w.next_day IS NOT NULL AS returned
  FROM waits w
  JOIN customer_segments g ON g.country = w.country AND g.client_id = w.client_id
   AND w.day >= g.cust_segmentation_validity_start_date
   AND (g.cust_segmentation_validity_end_date IS NULL OR w.day <= g.cust_segmentation_validity_end_date)
), ended AS (
  SELECT country, segmentation_desc, segment_desc, days, count(*) AS returned,
         (SELECT count(*) FROM segment_waits o WHERE o.country = s.country AND o.segmentation_desc = s.segmentation_desc
           AND o.segment_desc IS NOT DISTINCT FROM s.segment_desc AND o.days >= s.days) AS at_risk
  FROM segment_waits s WHERE returned GROUP BY ALL
)
SELECT country, segmentation_desc, segment_desc, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, CAST(returned AS BIGINT) AS returned,
       product(1 - returned / at_risk) OVER (PARTITION BY country, segmentation_desc, segment_desc ORDER BY days) AS not_returned
FROM ended
