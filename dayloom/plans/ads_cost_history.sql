SELECT CAST(imp_date AS DATE) AS dtstatdate, campaign_name, @CAMPAIGN_GAME@ AS game_name, os, age, gender,
       CAST(CASE WHEN impressions = '' THEN '0' ELSE impressions END AS DECIMAL(38, 9)) AS impressions,
       CAST(CASE WHEN reach = '' THEN '0' ELSE reach END AS DECIMAL(38, 9)) AS reach,
       CAST(CASE WHEN clicks = '' THEN '0' ELSE clicks END AS DECIMAL(38, 9)) AS clicks,
       CAST(CASE WHEN install = '' THEN '0' ELSE install END AS DECIMAL(38, 9)) AS install,
       CAST(CASE WHEN spend = '' THEN '0' ELSE spend END AS DECIMAL(38, 9)) AS spend
FROM ads_staging
