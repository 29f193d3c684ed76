SELECT game_name, os, dtstatdate - CAST(length(bitmap) - 1 AS INTEGER) AS restart_day, count(*) AS rows,
       CAST(max((dtstatdate - reg_date) + 1 - length(bitmap)) AS INTEGER) AS max_missing_days
FROM user_bitmap_prev
WHERE length(bitmap) < (dtstatdate - reg_date) + 1
GROUP BY ALL
