SELECT game_name, uid, min(time) AS first_login, max(time) AS last_login,
       count(*) AS login_rows, count(DISTINCT local_day) AS active_days
FROM @LOGIN@ l WHERE uid IS NOT NULL
GROUP BY game_name, uid
