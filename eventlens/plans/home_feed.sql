-- Inbox entries with post content, all users.
WITH a AS (
  SELECT follower, followee, action, ts, CASE action WHEN 'follow' THEN 0 ELSE 1 END AS rk
  FROM follow_actions WHERE action IN ('follow', 'unfollow')
), last AS (
  SELECT follower, followee, arg_max(action, epoch_us(ts) * 2 + rk) AS act FROM a GROUP BY follower, followee
), edges AS (SELECT follower, followee FROM last WHERE act = 'follow'), top AS (
  SELECT author, post_key, ts FROM posts QUALIFY row_number() OVER (PARTITION BY author ORDER BY ts DESC, post_key DESC) <= 2
)
SELECT e.follower, top.author, top.post_key, top.ts, p.content
FROM edges e JOIN top ON top.author = e.followee JOIN posts p ON p.post_key = top.post_key
