WITH firsts AS (
  SELECT game_name, os, uid, min(local_day) AS reg_date FROM @REG@ r
  WHERE game_name IS NOT NULL AND os IS NOT NULL AND uid IS NOT NULL GROUP BY game_name, os, uid),
members AS (
  SELECT * FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM user_reg_prev p WHERE p.game_name = f.game_name AND p.os = f.os AND p.uid = f.uid)),
act AS (SELECT DISTINCT game_name, uid, local_day FROM @LOGIN@ l WHERE uid IS NOT NULL),
flags AS (
  SELECT m.game_name, m.os, m.uid, m.reg_date,
         EXISTS (SELECT 1 FROM act a WHERE a.game_name = m.game_name AND a.uid = m.uid AND a.local_day = m.reg_date + 1) AS h1,
         EXISTS (SELECT 1 FROM act a WHERE a.game_name = m.game_name AND a.uid = m.uid AND a.local_day = m.reg_date + 3) AS h3,
         EXISTS (SELECT 1 FROM act a WHERE a.game_name = m.game_name AND a.uid = m.uid AND a.local_day = m.reg_date + 7) AS h7
  FROM members m)
SELECT game_name, os, reg_date, count(*) AS cohort_size,
       CASE WHEN reg_date + 1 <= DATE '2025-03-28' THEN count_if(h1) END AS d1,
       CASE WHEN reg_date + 3 <= DATE '2025-03-28' THEN count_if(h3) END AS d3,
       CASE WHEN reg_date + 7 <= DATE '2025-03-28' THEN count_if(h7) END AS d7
FROM flags GROUP BY game_name, os, reg_date
