SELECT CAST(imp_date AS DATE), campaign_name, @CAMPAIGN_GAME@, os, age, gender,
       CAST(CASE WHEN impressions = '' THEN '0' ELSE impressions END AS DECIMAL(38, 9)),
       CAST(CASE WHEN reach = '' THEN '0' ELSE reach END AS DECIMAL(38, 9)),
       CAST(CASE WHEN clicks = '' THEN '0' ELSE clicks END AS DECIMAL(38, 9)),
       CAST(CASE WHEN install = '' THEN '0' ELSE install END AS DECIMAL(38, 9)),
       CAST(CASE WHEN spend = '' THEN '0' ELSE spend END AS DECIMAL(38, 9))
FROM ads_staging WHERE imp_date = '2025-02-14'
