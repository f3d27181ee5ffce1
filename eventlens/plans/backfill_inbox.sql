-- Entries written when a follow creates an edge: the followee's newest two posts so far.
WITH a AS (
  SELECT follower, followee, action, ts, CASE action WHEN 'follow' THEN 0 ELSE 1 END AS rk
  FROM follow_actions WHERE action IN ('follow', 'unfollow')
), t AS (
  SELECT *, lag(action) OVER (PARTITION BY follower, followee ORDER BY ts, rk) AS prev FROM a
), tr AS (
  SELECT follower, followee, ts, rk,
         action = 'follow' AND coalesce(prev, 'unfollow') <> 'follow' AS created,
         action = 'unfollow' AND prev = 'follow' AS removed
  FROM t WHERE (action = 'follow' AND coalesce(prev, 'unfollow') <> 'follow') OR (action = 'unfollow' AND prev = 'follow')
)
SELECT c.follower, c.followee AS author, p.post_key, c.ts AS follow_ts, p.ts AS post_ts
FROM tr c JOIN posts p ON c.created AND p.author = c.followee AND p.ts <= c.ts
QUALIFY row_number() OVER (PARTITION BY c.follower, c.followee, c.ts ORDER BY p.ts DESC, p.post_key DESC) <= 2
