-- Customers of each first-basket month who buy again n months later, and their share.
WITH active AS (
  SELECT DISTINCT country, client_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
  FROM basket_lines WHERE client_id <> '-1'
), firsts AS (
  SELECT country, client_id, min(month) AS cohort_month FROM active GROUP BY country, client_id
), counts AS (
  SELECT a.country, f.cohort_month,
         CAST(datediff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
         count(*) AS customers
  FROM active a JOIN firsts f ON a.country = f.country AND a.client_id = f.client_id
  GROUP BY a.country, f.cohort_month, months_since
)
SELECT c.country, c.cohort_month, c.months_since, c.customers, s.customers AS cohort_size,
       c.customers / s.customers AS retention
FROM counts c JOIN counts s
  ON c.country = s.country AND c.cohort_month = s.cohort_month AND s.months_since = 0
