WITH act AS (
  SELECT DISTINCT game_name, uid, local_day FROM @LOGIN@ l
  WHERE uid IS NOT NULL AND local_day BETWEEN DATE '2025-03-01' AND DATE '2025-03-28'),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-03-01', DATE '2025-03-29', INTERVAL 1 DAY) t(d)),
grid AS (SELECT g.game_name, days.day FROM (SELECT DISTINCT game_name FROM login_log) g CROSS JOIN days),
counts AS (
  SELECT grid.game_name, grid.day,
         count(DISTINCT CASE WHEN a.local_day = grid.day THEN a.uid END) AS dau,
         count(DISTINCT CASE WHEN a.local_day > grid.day - 7 THEN a.uid END) AS wau,
         count(DISTINCT a.uid) AS mau
  FROM grid LEFT JOIN act a
    ON a.game_name = grid.game_name AND a.local_day <= grid.day AND a.local_day > grid.day - 28
  GROUP BY grid.game_name, grid.day)
SELECT game_name, day, dau, wau, mau, CASE WHEN mau <> 0 THEN dau / mau END AS stickiness FROM counts
