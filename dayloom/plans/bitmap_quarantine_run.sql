WITH good AS (
  SELECT b.* FROM user_bitmap_prev b WHERE dtstatdate = DATE '2025-02-28' AND NOT EXISTS (
    SELECT 1 FROM @SQL:bitmap_state_validation@ p
    WHERE p.game_name IS NOT DISTINCT FROM b.game_name AND p.os IS NOT DISTINCT FROM b.os AND p.uid IS NOT DISTINCT FROM b.uid
      AND p.reg_date IS NOT DISTINCT FROM b.reg_date AND p.bitmap IS NOT DISTINCT FROM b.bitmap)),
act AS (SELECT DISTINCT game_name, uid FROM @LOGIN@ l WHERE uid IS NOT NULL AND local_day = DATE '2025-03-01')
SELECT DATE '2025-03-01' AS dtstatdate, g.reg_date, g.game_name, g.os, g.uid,
       g.bitmap || CASE WHEN a.uid IS NULL THEN '0' ELSE '1' END AS bitmap
FROM good g LEFT JOIN act a ON a.game_name = g.game_name AND a.uid = g.uid
UNION ALL
SELECT dtstatdate, reg_date, game_name, os, uid, '1' FROM @SQL:register_snapshot@ s WHERE reg_date = DATE '2025-03-01'
