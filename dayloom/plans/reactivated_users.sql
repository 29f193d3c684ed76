WITH act AS (SELECT DISTINCT game_name, uid, local_day FROM @LOGIN@ l WHERE uid IS NOT NULL),
lagged AS (
  SELECT game_name, uid, local_day,
         lag(local_day) OVER (PARTITION BY game_name, uid ORDER BY local_day) AS prev_day
  FROM act)
SELECT game_name, local_day AS day, count(*) AS reactivated
FROM lagged
WHERE local_day BETWEEN DATE '2025-03-09' AND DATE '2025-03-28' AND local_day - prev_day > 7
GROUP BY game_name, local_day
