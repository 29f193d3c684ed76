SELECT day, game_name, os, spend, new_keys, retained,
       CASE WHEN retained <> 0 THEN CAST(spend AS DOUBLE) / retained END AS cost_per_retained
FROM (SELECT a.day, a.game_name, a.os, a.spend, a.new_keys,
             CASE WHEN a.day + 7 <= DATE '2025-03-28' THEN coalesce(c.d7, 0) END AS retained
      FROM @SQL:acquisition_vs_registration@ a
      LEFT JOIN @SQL:retention_cohorts@ c ON c.reg_date = a.day AND c.game_name = a.game_name AND c.os = a.os) j
