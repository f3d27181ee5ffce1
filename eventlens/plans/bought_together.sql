WITH bought AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
pairs AS (
  SELECT a.item_id, b.item_id AS other_id, count(*) AS buyers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY ALL
)
SELECT item_id, other_id, buyers, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_id) AS rnk
FROM pairs
QUALIFY rnk <= 10
