WITH pairs AS (
  SELECT p.*, list_filter(p.actions, lambda x: contains(x.action_type, 'mobile_app_install'))[1] AS a
  FROM (SELECT i.*, l.attribution_setting AS setting FROM ad_insights i JOIN ad_list l ON i.ad_name = l.ad_name) p),
checked AS (
  SELECT ad_name, date_start, age, gender, setting AS attribution_setting,
         NOT coalesce(regexp_matches(campaign_name, '^[\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Pc}]+-'), false) AS no_os,
         a IS NOT NULL AND (
           (setting = '1d_view_1d_click'
              AND NOT coalesce(regexp_matches(a."1d_click", '^\s*[+-]?[0-9]+\s*$'), false)
              AND NOT coalesce(regexp_matches(a."1d_view", '^\s*[+-]?[0-9]+\s*$'), false))
           OR (setting = 'skan' AND NOT coalesce(regexp_matches(a.skan_click, '^\s*[+-]?[0-9]+\s*$'), false))
         ) AS no_count
  FROM pairs)
SELECT DISTINCT ad_name, date_start, age, gender, attribution_setting, 'no_os' AS reason FROM checked WHERE no_os
UNION
SELECT DISTINCT ad_name, date_start, age, gender, attribution_setting, 'no_count' FROM checked WHERE coalesce(no_count, false)
