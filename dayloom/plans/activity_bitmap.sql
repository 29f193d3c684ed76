WITH prev AS (SELECT reg_date, game_name, os, uid FROM user_reg_prev WHERE dtstatdate = DATE '2025-02-28'),
ev AS (SELECT local_day AS reg_date, game_name, os, uid FROM @REG@ r WHERE local_day = DATE '2025-03-01'),
snap AS (
  SELECT coalesce(p.reg_date, e.reg_date) AS reg_date, coalesce(p.game_name, e.game_name) AS game_name,
         coalesce(p.os, e.os) AS os, coalesce(p.uid, e.uid) AS uid
  FROM prev p FULL OUTER JOIN ev e ON p.game_name = e.game_name AND p.os = e.os AND p.uid = e.uid),
act AS (SELECT DISTINCT game_name, uid FROM @LOGIN@ l WHERE uid IS NOT NULL AND local_day = DATE '2025-03-01')
SELECT DATE '2025-03-01' AS dtstatdate, b.reg_date, b.game_name, b.os, b.uid,
       b.bitmap || CASE WHEN a.uid IS NULL THEN '0' ELSE '1' END AS bitmap
FROM user_bitmap_prev b LEFT JOIN act a ON a.game_name = b.game_name AND a.uid = b.uid
WHERE b.dtstatdate = DATE '2025-02-28'
UNION ALL
SELECT DATE '2025-03-01', reg_date, game_name, os, uid, '1' FROM snap WHERE reg_date = DATE '2025-03-01'
