SELECT ad_name, count(*) AS listings,
       count(DISTINCT attribution_setting) + max(CASE WHEN attribution_setting IS NULL THEN 1 ELSE 0 END) AS settings,
       count(DISTINCT attribution_setting) + max(CASE WHEN attribution_setting IS NULL THEN 1 ELSE 0 END) > 1 AS conflict
FROM ad_list GROUP BY ad_name HAVING count(*) > 1
