-- Relation rows after replaying follow requests: attends and fans.
WITH a AS (
  SELECT follower, followee, action, ts, CASE action WHEN 'follow' THEN 0 ELSE 1 END AS rk
  FROM follow_actions WHERE action IN ('follow', 'unfollow')
), last AS (
  SELECT follower, followee, arg_max(action, epoch_us(ts) * 2 + rk) AS act FROM a GROUP BY follower, followee
), edges AS (SELECT follower, followee FROM last WHERE act = 'follow')
SELECT follower AS user_id, 'attends' AS family, followee AS other FROM edges
UNION ALL SELECT followee, 'fans', follower FROM edges
