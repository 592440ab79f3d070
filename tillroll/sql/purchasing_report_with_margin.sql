-- Purchasing report rows whose 2-net margin could be computed.
SELECT * FROM purchasing_report WHERE marge_2net IS NOT NULL
