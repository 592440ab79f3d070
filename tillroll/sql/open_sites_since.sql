-- Stores with an open period ending on or after 2021-01-01 or never.
SELECT DISTINCT site_unique_code
FROM d_site_lifecycle
WHERE site_status_code = 'OPE'
  AND (site_status_end_date IS NULL OR CAST(site_status_end_date AS DATE) >= DATE '2021-01-01')
