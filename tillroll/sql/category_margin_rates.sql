-- Turnover, 3-net margin and margin rate per month, country and group level-4 category.
SELECT id_month_sld, country, ds_nom_lv4_intl, sum(turnover) AS turnover,
       sum(marge_3net) AS marge_3net,
       CASE WHEN sum(turnover) = 0 THEN NULL ELSE sum(marge_3net) / sum(turnover) END AS margin_rate
FROM purchasing_report
GROUP BY id_month_sld, country, ds_nom_lv4_intl
