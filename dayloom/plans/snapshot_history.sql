WITH counted AS (
  SELECT reg_date, game_name, os, uid, dtstatdate, count(*) AS copies FROM @SQL:register_backfill@ s GROUP BY ALL),
runs AS (
  SELECT *, dtstatdate - CAST(row_number() OVER (PARTITION BY reg_date, game_name, os, uid, copies ORDER BY dtstatdate) AS INTEGER) AS run FROM counted)
SELECT reg_date, game_name, os, uid, copies, min(dtstatdate) AS first_day, nullif(max(dtstatdate), DATE '2025-03-28') AS last_day
FROM runs GROUP BY reg_date, game_name, os, uid, copies, run
