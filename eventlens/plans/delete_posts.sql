-- Inbox entries that change when the requested posts are deleted.
WITH a AS (
  SELECT follower, followee, action, epoch_us(ts) * 2 + (action = 'unfollow')::BIGINT AS turn
  FROM follow_actions WHERE action IN ('follow', 'unfollow')
), edges AS (
  SELECT follower, followee FROM a GROUP BY ALL HAVING arg_max(action, turn) = 'follow'
), before AS (
  SELECT author, post_key FROM posts
  QUALIFY row_number() OVER (PARTITION BY author ORDER BY ts DESC, post_key DESC) <= 2
), after AS (
  SELECT author, post_key FROM posts p
  WHERE NOT EXISTS (SELECT 1 FROM post_deletes d WHERE d.post_key = p.post_key)
  QUALIFY row_number() OVER (PARTITION BY author ORDER BY ts DESC, post_key DESC) <= 2
), changed AS (
  SELECT *, 'removed' AS change FROM (FROM before EXCEPT FROM after)
  UNION ALL SELECT *, 'added' FROM (FROM after EXCEPT FROM before)
)
SELECT follower, author, post_key, change FROM edges JOIN changed ON author = followee
