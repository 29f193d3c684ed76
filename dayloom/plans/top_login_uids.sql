SELECT game_name, rank, uid, logins FROM (
  SELECT game_name, uid, logins,
         CAST(row_number() OVER (PARTITION BY game_name ORDER BY logins DESC, uid ASC) AS INTEGER) AS rank
  FROM (SELECT game_name, uid, count(*) AS logins FROM @LOGIN@ l WHERE uid IS NOT NULL GROUP BY game_name, uid) c
) r WHERE rank <= 10
