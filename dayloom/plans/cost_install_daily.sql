SELECT dtstatdate, game_name, os, sum(spend) AS spend, sum(install) AS installs, sum(impressions) AS impressions,
       sum(clicks) AS clicks,
       CASE WHEN sum(install) <> 0 THEN CAST(sum(spend) AS DOUBLE) / CAST(sum(install) AS DOUBLE) END AS cpi
FROM @FACT@ f GROUP BY dtstatdate, game_name, os
