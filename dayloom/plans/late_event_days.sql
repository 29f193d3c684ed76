WITH rows AS (
  SELECT 'register' AS source, game_name, local_day, load_time,
         to_timestamp((CAST(local_day - DATE '1970-01-01' AS BIGINT) + 1) * 86400 - 28800) AS close FROM @REG@ r
  UNION ALL
  SELECT 'login', game_name, local_day, load_time,
         to_timestamp((CAST(local_day - DATE '1970-01-01' AS BIGINT) + 1) * 86400 - 28800) FROM @LOGIN@ l),
late AS (
  SELECT source, game_name, local_day, count(*) AS late_rows,
         max(epoch_us(load_time) - epoch_us(close)) / 3.6e9 AS max_delay_hours
  FROM rows WHERE load_time >= close GROUP BY source, game_name, local_day)
SELECT source, game_name, local_day, late_rows, max_delay_hours,
       min(local_day) OVER (PARTITION BY source, game_name) AS rerun_from
FROM late
