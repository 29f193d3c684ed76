WITH prev AS (SELECT reg_date, game_name, os, uid FROM user_reg_prev WHERE dtstatdate = DATE '2025-02-28'),
ev AS (SELECT local_day AS reg_date, game_name, os, uid FROM @REG@ r WHERE local_day = DATE '2025-03-01')
SELECT DATE '2025-03-01' AS dtstatdate,
       coalesce(p.reg_date, e.reg_date) AS reg_date, coalesce(p.game_name, e.game_name) AS game_name,
       coalesce(p.os, e.os) AS os, coalesce(p.uid, e.uid) AS uid
FROM prev p FULL OUTER JOIN ev e ON p.game_name = e.game_name AND p.os = e.os AND p.uid = e.uid
