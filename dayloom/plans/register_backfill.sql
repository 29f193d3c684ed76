WITH ev AS (
  SELECT local_day, game_name, os, uid FROM @REG@ r WHERE local_day BETWEEN DATE '2025-03-01' AND DATE '2025-03-28'),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-03-01', DATE '2025-03-29', INTERVAL 1 DAY) t(d)),
prev AS (SELECT reg_date, game_name, os, uid FROM user_reg_prev WHERE dtstatdate = DATE '2025-02-28'),
cnt AS (
  SELECT game_name, os, uid, local_day AS day, count(*) AS n FROM ev
  WHERE game_name IS NOT NULL AND os IS NOT NULL AND uid IS NOT NULL GROUP BY ALL),
prev_keyed AS (
  SELECT d.day AS dtstatdate, p.reg_date, p.game_name, p.os, p.uid,
         (SELECT coalesce(CAST(round(product(c.n)) AS BIGINT), 1) FROM cnt c
           WHERE c.game_name = p.game_name AND c.os = p.os AND c.uid = p.uid AND c.day <= d.day) AS m
  FROM prev p CROSS JOIN days d
  WHERE p.game_name IS NOT NULL AND p.os IS NOT NULL AND p.uid IS NOT NULL),
new_keys AS (
  SELECT game_name, os, uid, min(day) AS f FROM cnt c
  WHERE NOT EXISTS (SELECT 1 FROM prev p WHERE p.game_name = c.game_name AND p.os = c.os AND p.uid = c.uid)
  GROUP BY ALL),
new_keyed AS (
  SELECT d.day AS dtstatdate, k.f AS reg_date, k.game_name, k.os, k.uid,
         (SELECT CAST(round(product(c.n)) AS BIGINT) FROM cnt c
           WHERE c.game_name = k.game_name AND c.os = k.os AND c.uid = k.uid AND c.day <= d.day) AS m
  FROM new_keys k JOIN days d ON d.day >= k.f),
keyed AS (SELECT * FROM prev_keyed UNION ALL SELECT * FROM new_keyed),
expanded AS (SELECT dtstatdate, reg_date, game_name, os, uid, unnest(range(m)) AS copy FROM keyed)
SELECT dtstatdate, reg_date, game_name, os, uid FROM expanded
UNION ALL
SELECT d.day, p.reg_date, p.game_name, p.os, p.uid FROM prev p CROSS JOIN days d
WHERE p.game_name IS NULL OR p.os IS NULL OR p.uid IS NULL
UNION ALL
SELECT d.day, e.local_day, e.game_name, e.os, e.uid FROM ev e JOIN days d ON d.day >= e.local_day
WHERE e.game_name IS NULL OR e.os IS NULL OR e.uid IS NULL
