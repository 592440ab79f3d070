-- Ten brands with the largest 3-net euro margin per month and country.
WITH sums AS (
  SELECT id_month_sld, country, ds_supplier_brand, sum(marge_3net_eur) AS marge_3net_eur
  FROM purchasing_report
  WHERE ds_supplier_brand IS NOT NULL
  GROUP BY ALL
  HAVING sum(marge_3net_eur) IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_month_sld, country
                               ORDER BY marge_3net_eur DESC, ds_supplier_brand ASC) AS rnk
  FROM sums
)
SELECT id_month_sld, country, CAST(rnk AS INTEGER) AS rank, ds_supplier_brand, marge_3net_eur
FROM ranked
WHERE rnk <= 10
