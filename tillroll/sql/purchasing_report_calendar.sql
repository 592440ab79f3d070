-- Purchasing report with year, first day of month and month name.
SELECT *, CAST(id_month_sld // 100 AS INTEGER) AS year,
       make_date(CAST(id_month_sld // 100 AS INTEGER), CAST(id_month_sld % 100 AS INTEGER), 1) AS period,
       strftime(make_date(CAST(id_month_sld // 100 AS INTEGER), CAST(id_month_sld % 100 AS INTEGER), 1), '%B')
         AS month_name
FROM purchasing_report
