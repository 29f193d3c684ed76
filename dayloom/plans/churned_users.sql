WITH players AS (
  SELECT game_name, uid, min(reg_date) AS reg_date FROM (
    SELECT game_name, uid, reg_date FROM user_reg_prev
    UNION ALL SELECT game_name, uid, local_day FROM @REG@ r) x
  WHERE uid IS NOT NULL AND game_name IS NOT NULL
  GROUP BY game_name, uid),
logins AS (
  SELECT game_name, uid, max(local_day) AS last_login_day,
         bool_or(local_day BETWEEN DATE '2025-03-22' AND DATE '2025-03-28') AS recent
  FROM @LOGIN@ l WHERE uid IS NOT NULL GROUP BY game_name, uid)
SELECT p.game_name, p.uid, p.reg_date, l.last_login_day
FROM players p LEFT JOIN logins l ON p.game_name = l.game_name AND p.uid = l.uid
WHERE NOT coalesce(l.recent, false)
