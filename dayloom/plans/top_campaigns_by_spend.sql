WITH per AS (
  SELECT dtstatdate, game_name, campaign_name, coalesce(sum(spend), 0) AS spend
  FROM @FACT@ f WHERE game_name IS NOT NULL GROUP BY dtstatdate, game_name, campaign_name),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dtstatdate, game_name ORDER BY spend DESC, campaign_name ASC) AS INTEGER) AS rank
  FROM per)
SELECT dtstatdate, game_name, rank, campaign_name, spend FROM ranked WHERE rank <= 5
