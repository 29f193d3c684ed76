SELECT date_start, count(*) AS rows, count(*) - count(DISTINCT i) AS repeat_rows,
       count_if(len(list_filter(coalesce(actions, []), lambda x: contains(x.action_type, 'mobile_app_install'))) = 0)
         AS no_install_action,
       count_if(
         (spend IS NOT NULL AND spend <> '' AND NOT regexp_matches(spend, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'))
         OR (impressions IS NOT NULL AND impressions <> '' AND NOT regexp_matches(impressions, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'))
         OR (reach IS NOT NULL AND reach <> '' AND NOT regexp_matches(reach, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'))
         OR (clicks IS NOT NULL AND clicks <> '' AND NOT regexp_matches(clicks, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'))
       ) AS bad_metric,
       count_if(NOT coalesce(regexp_matches(campaign_name, '^[\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Pc}]+-'), false)) AS no_os,
       count_if(NOT coalesce(regexp_matches(campaign_name, '-[A-Za-z0-9_]+-'), false)) AS no_game
FROM ad_insights i GROUP BY date_start
