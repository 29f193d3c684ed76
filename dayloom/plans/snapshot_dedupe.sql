WITH both_sides AS (
  SELECT reg_date, game_name, os, uid FROM user_reg_prev
  UNION ALL
  SELECT local_day, game_name, os, uid FROM @REG@ r WHERE local_day BETWEEN DATE '2025-03-01' AND DATE '2025-03-28')
SELECT DATE '2025-03-28' AS dtstatdate, min(reg_date) AS reg_date, game_name, os, uid
FROM both_sides WHERE game_name IS NOT NULL AND os IS NOT NULL AND uid IS NOT NULL
GROUP BY game_name, os, uid
UNION ALL
SELECT DATE '2025-03-28', reg_date, game_name, os, uid
FROM both_sides WHERE game_name IS NULL OR os IS NULL OR uid IS NULL
