WITH listings AS (SELECT ad_name, count(*) AS listings FROM ad_list GROUP BY ad_name),
pairs AS (
  SELECT l.attribution_setting, i.ad_name, n.listings,
         CAST(CASE WHEN i.spend IS NULL OR i.spend = '' THEN '0' ELSE i.spend END AS DECIMAL(38, 9)) AS spend
  FROM ad_insights i JOIN ad_list l ON i.ad_name = l.ad_name JOIN listings n ON n.ad_name = i.ad_name)
SELECT attribution_setting, count(DISTINCT ad_name) AS ads, count(*) AS pairs, sum(spend) AS spend_total,
       sum(CASE WHEN listings > 1 THEN spend ELSE 0 END) AS double_counted_spend
FROM pairs GROUP BY attribution_setting
