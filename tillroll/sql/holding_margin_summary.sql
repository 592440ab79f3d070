-- Yearly euro turnover and margins per supplier holding and country.
SELECT CAST(id_month_sld // 100 AS INTEGER) AS year, country, holding_id, holding,
       sum(to_eur) AS to_eur, sum(marge_3net_eur) AS marge_3net_eur,
       sum(marge_5net_eur) AS marge_5net_eur, CAST(count(*) AS BIGINT) AS report_rows
FROM purchasing_report
GROUP BY ALL
