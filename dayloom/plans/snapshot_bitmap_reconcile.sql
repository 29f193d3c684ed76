WITH s AS (SELECT game_name, os, uid, count(*) AS n FROM user_reg_prev GROUP BY ALL),
b AS (SELECT game_name, os, uid, count(*) AS n FROM user_bitmap_prev GROUP BY ALL),
j AS (
  SELECT coalesce(s.game_name, b.game_name) AS game_name, s.n AS s_rows, b.n AS b_rows
  FROM s FULL OUTER JOIN b
    ON s.game_name IS NOT DISTINCT FROM b.game_name AND s.os IS NOT DISTINCT FROM b.os
   AND s.uid IS NOT DISTINCT FROM b.uid)
SELECT game_name, coalesce(sum(s_rows), 0) AS snapshot_rows, count(s_rows) AS snapshot_keys,
       coalesce(sum(b_rows), 0) AS bitmap_rows, count(b_rows) AS bitmap_keys,
       count_if(s_rows IS NOT NULL AND b_rows IS NULL) AS missing_bitmap,
       count_if(b_rows IS NOT NULL AND s_rows IS NULL) AS missing_snapshot
FROM j GROUP BY game_name
