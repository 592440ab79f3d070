-- Status rows whose code is valid under their country's rule.
SELECT country, basket_unique_code, basket_status_code, basket_status_sde
FROM d_basket_status
WHERE CASE country WHEN 'ES' THEN basket_status_code IN ('1')
                   WHEN 'PT' THEN basket_status_code IN ('1', '3', '4', '5', '7', '8', '9')
                   WHEN 'RO' THEN basket_status_code IN ('1', '2')
                   WHEN 'PL' THEN basket_status_code IN ('1', '9')
                   WHEN 'HU' THEN basket_status_code IN ('Valid')
                   ELSE FALSE END
