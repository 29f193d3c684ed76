WITH firsts AS (
  SELECT game_name, os, uid, min(local_day) AS reg_date FROM @REG@ r
  WHERE game_name IS NOT NULL AND os IS NOT NULL AND uid IS NOT NULL GROUP BY game_name, os, uid),
members AS (
  SELECT * FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM user_reg_prev p WHERE p.game_name = f.game_name AND p.os = f.os AND p.uid = f.uid)),
act AS (SELECT DISTINCT game_name, uid, local_day FROM @LOGIN@ l WHERE uid IS NOT NULL),
ns AS (SELECT CAST(n AS INTEGER) AS n FROM range(0, 28) t(n)),
grid AS (SELECT m.*, ns.n FROM members m CROSS JOIN ns)
SELECT game_name, n,
       count_if(reg_date + n <= DATE '2025-03-28') AS cohort,
       count_if(reg_date + n <= DATE '2025-03-28' AND EXISTS (
         SELECT 1 FROM act a WHERE a.game_name = grid.game_name AND a.uid = grid.uid AND a.local_day = grid.reg_date + grid.n)) AS retained,
       CASE WHEN count_if(reg_date + n <= DATE '2025-03-28') <> 0 THEN
         count_if(reg_date + n <= DATE '2025-03-28' AND EXISTS (
           SELECT 1 FROM act a WHERE a.game_name = grid.game_name AND a.uid = grid.uid AND a.local_day = grid.reg_date + grid.n))
         / count_if(reg_date + n <= DATE '2025-03-28') END AS rate
FROM grid GROUP BY game_name, n
