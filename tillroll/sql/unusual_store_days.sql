-- Store days whose till lines lie far from those of the same weekdays up to four weeks around them.
WITH counted AS (
  SELECT country, site_code, basket_sales_date AS day, count(*) AS lines
  FROM f_basket_detail
  WHERE CAST(partition_time AS DATE) >= DATE '2021-01-01' AND site_code IS NOT NULL AND basket_sales_date IS NOT NULL
  GROUP BY ALL
), filled AS (
  SELECT s.country, s.site_code, CAST(s.day AS DATE) AS day, coalesce(c.lines, 0) AS lines
  FROM (SELECT country, site_code, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day
        FROM counted GROUP BY country, site_code) s
  LEFT JOIN counted c ON c.country IS NOT DISTINCT FROM s.country AND c.site_code = s.site_code AND c.day = s.day
), compared AS (
  SELECT a.country, a.site_code, a.day, a.lines, b.lines AS other, median(b.lines) OVER (PARTITION BY a.country, a.site_code, a.day) AS expected
  FROM filled a
  JOIN filled b ON b.country IS NOT DISTINCT FROM a.country AND b.site_code = a.site_code AND b.day <> a.day
   AND abs(b.day - a.day) <= 28 AND abs(b.day - a.day) % 7 = 0
), judged AS (
  SELECT country, site_code, day, lines, expected, median(abs(other - expected)) AS spread
  FROM compared GROUP BY ALL
)
SELECT country, site_code, day, CAST(lines AS BIGINT) AS lines, expected, spread,
       CASE WHEN lines < expected THEN 'low' ELSE 'high' END AS kind
FROM judged
WHERE abs(lines - expected) >= 20 AND abs(lines - expected) > 5 * spread
