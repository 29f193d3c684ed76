SELECT campaign_name, @CAMPAIGN_OS@ AS os, @CAMPAIGN_GAME@ AS game_name FROM (
  SELECT campaign_name FROM ad_insights UNION SELECT campaign_name FROM ads_staging) n
WHERE campaign_name IS NOT NULL
