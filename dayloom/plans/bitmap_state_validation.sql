WITH b AS (
  SELECT *, count(*) OVER (PARTITION BY dtstatdate, reg_date, game_name, os, uid, bitmap) AS copies
  FROM user_bitmap_prev),
checks AS (
  SELECT game_name, os, uid, reg_date, bitmap, 'length' AS problem FROM b
    WHERE length(bitmap) <> (dtstatdate - reg_date) + 1
  UNION ALL SELECT game_name, os, uid, reg_date, bitmap, 'chars' FROM b WHERE regexp_matches(bitmap, '[^01]')
  UNION ALL SELECT game_name, os, uid, reg_date, bitmap, 'first' FROM b WHERE NOT starts_with(bitmap, '1')
  UNION ALL SELECT game_name, os, uid, reg_date, bitmap, 'duplicate' FROM b WHERE copies > 1
  UNION ALL SELECT game_name, os, uid, reg_date, bitmap, 'no_snapshot' FROM b
    WHERE NOT EXISTS (SELECT 1 FROM user_reg_prev s
                      WHERE s.game_name IS NOT DISTINCT FROM b.game_name AND s.os IS NOT DISTINCT FROM b.os
                        AND s.uid IS NOT DISTINCT FROM b.uid AND s.reg_date IS NOT DISTINCT FROM b.reg_date))
SELECT * FROM checks
