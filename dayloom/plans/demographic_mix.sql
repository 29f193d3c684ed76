WITH seg AS (
  SELECT game_name, age, gender, coalesce(sum(spend), 0) AS spend, coalesce(sum(install), 0) AS installs
  FROM @FACT@ f GROUP BY game_name, age, gender)
SELECT game_name, age, gender, spend, installs,
       CASE WHEN sum(spend) OVER (PARTITION BY game_name) <> 0
            THEN CAST(spend AS DOUBLE) / CAST(sum(spend) OVER (PARTITION BY game_name) AS DOUBLE) END AS spend_share
FROM seg
