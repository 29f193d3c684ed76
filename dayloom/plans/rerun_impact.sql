WITH stored AS (
  SELECT 'snapshot' AS table_name, dtstatdate, reg_date, game_name, os, uid, NULL AS bitmap, 1 AS s, 0 AS r FROM @INTIME:register_backfill@ a
  UNION ALL SELECT 'bitmap', dtstatdate, reg_date, game_name, os, uid, bitmap, 1, 0 FROM @INTIME:activity_backfill@ b),
rebuilt AS (
  SELECT 'snapshot' AS table_name, dtstatdate, reg_date, game_name, os, uid, NULL AS bitmap, 0 AS s, 1 AS r FROM @SQL:register_backfill@ a
  UNION ALL SELECT 'bitmap', dtstatdate, reg_date, game_name, os, uid, bitmap, 0, 1 FROM @SQL:activity_backfill@ b),
counted AS (
  SELECT table_name, dtstatdate, game_name, sum(s) AS s, sum(r) AS r FROM (SELECT * FROM stored UNION ALL SELECT * FROM rebuilt) u
  GROUP BY table_name, dtstatdate, reg_date, game_name, os, uid, bitmap)
SELECT table_name, dtstatdate, game_name, CAST(sum(s) AS BIGINT) AS stored_rows, CAST(sum(r) AS BIGINT) AS rebuilt_rows,
       CAST(sum(greatest(s - r, 0)) AS BIGINT) AS removed_rows, CAST(sum(greatest(r - s, 0)) AS BIGINT) AS added_rows
FROM counted GROUP BY table_name, dtstatdate, game_name
