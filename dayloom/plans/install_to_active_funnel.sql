WITH acq AS (
WITH ads AS (
  SELECT dtstatdate AS day, game_name, os, coalesce(sum(spend), 0) AS spend, coalesce(sum(install), 0) AS installs
  FROM @FACT@ f
  WHERE dtstatdate BETWEEN DATE '2025-03-01' AND DATE '2025-03-28' AND game_name IS NOT NULL AND os IS NOT NULL
  GROUP BY ALL),
firsts AS (
  SELECT * FROM (
    SELECT game_name, os, uid, min(local_day) AS day FROM @REG@ r
    WHERE game_name IS NOT NULL AND os IS NOT NULL AND uid IS NOT NULL
    GROUP BY ALL) f0
  WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-03-28'),
users AS (
  SELECT day, game_name, os, count(*) AS new_keys FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM user_reg_prev p WHERE p.game_name = f.game_name AND p.os = f.os AND p.uid = f.uid)
  GROUP BY ALL),
j AS (
  SELECT coalesce(a.day, u.day) AS day, coalesce(a.game_name, u.game_name) AS game_name, coalesce(a.os, u.os) AS os,
         coalesce(a.spend, 0) AS spend, coalesce(a.installs, 0) AS installs, coalesce(u.new_keys, 0) AS new_keys
  FROM ads a FULL OUTER JOIN users u ON a.day = u.day AND a.game_name = u.game_name AND a.os = u.os)
SELECT day, game_name, os, spend, installs, new_keys,
       CASE WHEN new_keys <> 0 THEN CAST(spend AS DOUBLE) / new_keys END AS cpr,
       CAST(installs - new_keys AS DECIMAL(38, 9)) AS install_gap
FROM j

), coh AS (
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

)
SELECT a.day, a.game_name, a.os, a.installs, a.new_keys,
       CASE WHEN a.day + 1 <= DATE '2025-03-28' THEN coalesce(c.d1, 0) END AS active_d1,
       CASE WHEN a.day + 7 <= DATE '2025-03-28' THEN coalesce(c.d7, 0) END AS active_d7
FROM acq a LEFT JOIN coh c ON c.reg_date = a.day AND c.game_name = a.game_name AND c.os = a.os
