SELECT time, game_name, data, min(load_time) AS load_time FROM login_log GROUP BY time, game_name, data
