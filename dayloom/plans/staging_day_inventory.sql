SELECT imp_date, count(*) AS rows,
       count(DISTINCT (imp_date, campaign_name, adset_name, os, age, gender, date_start, date_stop, spend,
                       impressions, reach, clicks, install)) AS distinct_rows,
       sum(CAST(CASE WHEN spend = '' THEN '0' ELSE spend END AS DECIMAL(38, 9))) AS spend_total,
       sum(CAST(CASE WHEN install = '' THEN '0' ELSE install END AS DECIMAL(38, 9))) AS install_total,
       count_if(install IS NULL) AS null_installs
FROM ads_staging GROUP BY imp_date
