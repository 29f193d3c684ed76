WITH req AS (SELECT * FROM (VALUES (DATE '2025-03-01'), (DATE '2025-03-05')) t(requested_day)),
last AS (
  SELECT 'snapshot' AS table_name, requested_day,
         (SELECT max(dtstatdate) FROM user_reg_prev WHERE dtstatdate < requested_day) AS last_day FROM req
  UNION ALL
  SELECT 'bitmap', requested_day,
         (SELECT max(dtstatdate) FROM user_bitmap_prev WHERE dtstatdate < requested_day) FROM req)
SELECT table_name, requested_day, last_day, (last_day IS NULL OR last_day = requested_day - 1) AS ok FROM last
