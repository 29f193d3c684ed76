WITH keys AS (
  SELECT game_name, os, uid, reg_date FROM user_reg_prev
  UNION ALL SELECT game_name, os, uid, local_day FROM @REG@ r)
SELECT game_name, uid,
       min(CASE WHEN os = 'gp' THEN reg_date END) AS gp_reg_date,
       min(CASE WHEN os = 'ios' THEN reg_date END) AS ios_reg_date
FROM keys WHERE game_name IS NOT NULL AND uid IS NOT NULL AND os IN ('gp', 'ios')
GROUP BY game_name, uid
HAVING min(CASE WHEN os = 'gp' THEN reg_date END) IS NOT NULL
   AND min(CASE WHEN os = 'ios' THEN reg_date END) IS NOT NULL
