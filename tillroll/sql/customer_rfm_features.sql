-- Recency, frequency and monetary value per identified customer as of 2023-01-01.
SELECT country, client_id,
       CAST(DATE '2023-01-01' - max(transaction_date) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS frequency,
       sum(caht) AS monetary,
       min(transaction_date) AS first_date
FROM basket_lines
WHERE client_id <> '-1' AND transaction_date < DATE '2023-01-01'
GROUP BY country, client_id
