-- Current lifecycle rows as of 2023-01-01.
SELECT site_unique_code, site_status_code, site_status_sde,
       CAST(site_status_start_date AS DATE) AS site_status_start_date
FROM d_site_lifecycle
WHERE site_status_current_flg IS NOT FALSE
  AND is_deleted IS NOT TRUE
  AND (site_status_end_date IS NULL OR CAST(site_status_end_date AS DATE) > DATE '2023-01-01')
