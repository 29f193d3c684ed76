WITH since AS (
  SELECT game_name, uid, min(since) AS since, bool_or(stored) AS stored FROM (
    SELECT game_name, uid, CAST(NULL AS DATE) AS since, true AS stored FROM user_reg_prev
    UNION ALL SELECT game_name, uid, local_day, false FROM @REG@ r) x
  WHERE uid IS NOT NULL GROUP BY game_name, uid),
lg AS (SELECT * FROM @LOGIN@ l WHERE uid IS NOT NULL)
SELECT lg.game_name, lg.local_day, count(*) AS login_rows, count(DISTINCT lg.uid) AS users
FROM lg LEFT JOIN since s ON lg.game_name = s.game_name AND lg.uid = s.uid
WHERE NOT coalesce(s.stored OR s.since <= lg.local_day, false)
GROUP BY lg.game_name, lg.local_day
