WITH bitmaps AS (
  SELECT DISTINCT game_name, uid, bitmap FROM @SQL:activity_backfill@ b WHERE dtstatdate = DATE '2025-03-28' AND uid IS NOT NULL),
active AS (
  SELECT DISTINCT game_name, uid, DATE '2025-03-28' - CAST(length(bitmap) - i AS INTEGER) AS t
  FROM (SELECT *, unnest(range(1, length(bitmap) + 1)) AS i FROM bitmaps) p WHERE substr(bitmap, i, 1) = '1'),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-03-01', DATE '2025-03-29', INTERVAL 1 DAY) t(d)),
players AS (
  SELECT b.game_name, b.uid, d.day, coalesce(bool_or(a.t BETWEEN d.day - 6 AND d.day), false) AS now,
         coalesce(bool_or(a.t BETWEEN d.day - 7 AND d.day - 1), false) AS before, coalesce(bool_or(a.t < d.day), false) AS ever
  FROM (SELECT DISTINCT game_name, uid FROM bitmaps) b CROSS JOIN days d
  LEFT JOIN active a ON a.game_name = b.game_name AND a.uid = b.uid GROUP BY ALL)
SELECT game_name, day, count_if(before) AS opening, count_if(now AND NOT before AND NOT ever) AS joined,
       count_if(now AND NOT before AND ever) AS returned, count_if(before AND NOT now) AS lapsed, count_if(now) AS closing
FROM players GROUP BY game_name, day
