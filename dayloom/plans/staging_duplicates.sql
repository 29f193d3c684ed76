SELECT imp_date, campaign_name, adset_name, os, age, gender, date_start, date_stop, spend, impressions, reach,
       clicks, install, count(*) AS copies
FROM ads_staging GROUP BY ALL HAVING count(*) > 1
