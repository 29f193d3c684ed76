SELECT ad_name, count(*) AS rows,
       coalesce(sum(CAST(CASE WHEN spend IS NULL OR spend = '' THEN '0' ELSE spend END AS DECIMAL(38, 9))), 0) AS spend_total,
       min(date_start) AS first_day, max(date_start) AS last_day
FROM ad_insights i WHERE NOT EXISTS (SELECT 1 FROM ad_list l WHERE l.ad_name = i.ad_name)
GROUP BY ad_name
