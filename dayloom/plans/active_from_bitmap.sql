WITH ev AS (
  SELECT local_day, game_name, os, uid FROM @REG@ r WHERE local_day BETWEEN DATE '2025-03-01' AND DATE '2025-03-28'),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-03-01', DATE '2025-03-29', INTERVAL 1 DAY) t(d)),
prev_keys AS (SELECT DISTINCT game_name, os, uid FROM user_reg_prev WHERE dtstatdate = DATE '2025-02-28'),
cnt AS (
  SELECT game_name, os, uid, local_day AS day, count(*) AS n FROM ev
  WHERE game_name IS NOT NULL AND os IS NOT NULL AND uid IS NOT NULL GROUP BY ALL),
firsts AS (
  SELECT c.game_name, c.os, c.uid, min(c.day) AS f FROM cnt c
  WHERE NOT EXISTS (SELECT 1 FROM prev_keys p WHERE p.game_name = c.game_name AND p.os = c.os AND p.uid = c.uid)
  GROUP BY ALL),
seed_keyed AS (
  SELECT k.f AS reg_date, k.game_name, k.os, k.uid, unnest(range(c.n)) AS copy
  FROM firsts k JOIN cnt c ON c.game_name = k.game_name AND c.os = k.os AND c.uid = k.uid AND c.day = k.f),
rows AS (
  SELECT reg_date, game_name, os, uid, bitmap AS base, DATE '2025-03-01' AS from_day FROM user_bitmap_prev
  WHERE dtstatdate = DATE '2025-02-28'
  UNION ALL SELECT reg_date, game_name, os, uid, '1', reg_date + 1 FROM seed_keyed
  UNION ALL SELECT local_day, game_name, os, uid, '1', local_day + 1 FROM ev
    WHERE game_name IS NULL OR os IS NULL OR uid IS NULL),
act AS (SELECT DISTINCT game_name, uid, local_day FROM @LOGIN@ l
        WHERE uid IS NOT NULL AND local_day BETWEEN DATE '2025-03-01' AND DATE '2025-03-28'),
users AS (SELECT DISTINCT game_name, uid FROM rows WHERE game_name IS NOT NULL AND uid IS NOT NULL),
strings AS (
  SELECT u.game_name, u.uid,
         string_agg(CASE WHEN a.uid IS NULL THEN '0' ELSE '1' END, '' ORDER BY d.day) AS activity
  FROM users u CROSS JOIN days d
  LEFT JOIN act a ON a.game_name = u.game_name AND a.uid = u.uid AND a.local_day = d.day
  GROUP BY u.game_name, u.uid),
bitmaps AS (
  SELECT d.day AS dtstatdate, r.reg_date, r.game_name, r.os, r.uid,
         r.base || substr(coalesce(s.activity, repeat('0', 28)), CAST(r.from_day - DATE '2025-03-01' AS INTEGER) + 1,
                          CAST(d.day - r.from_day AS INTEGER) + 1) AS bitmap
  FROM rows r JOIN days d ON d.day >= r.from_day - 1 AND d.day >= DATE '2025-03-01'
  LEFT JOIN strings s ON s.game_name = r.game_name AND s.uid = r.uid)
, ends AS (SELECT game_name, os, uid, bitmap FROM bitmaps WHERE dtstatdate = DATE '2025-03-28'),
chars AS (
  SELECT e.game_name, e.os, e.uid, d.day,
         CASE WHEN length(e.bitmap) >= CAST(DATE '2025-03-28' - d.day AS INTEGER) + 1
              THEN substr(e.bitmap, length(e.bitmap) - CAST(DATE '2025-03-28' - d.day AS INTEGER), 1) END AS ch
  FROM ends e CROSS JOIN days d)
SELECT game_name, os, day, count(DISTINCT uid) AS active_keys FROM chars
WHERE ch = '1' AND uid IS NOT NULL GROUP BY game_name, os, day
