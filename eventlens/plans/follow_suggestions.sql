-- The ten people whom most of those a user follows also follow, at the end of all requests.
WITH last AS (
    SELECT follower, followee, arg_max(action, (ts, action = 'unfollow')) AS action
    FROM follow_actions WHERE action IN ('follow', 'unfollow') GROUP BY ALL
),
edges AS (SELECT follower, followee FROM last WHERE action = 'follow'),
found AS (
    SELECT a.follower AS user_id, b.followee AS suggested, count(*) AS common
    FROM edges a JOIN edges b ON a.followee = b.follower
    WHERE a.follower <> b.followee AND NOT EXISTS (FROM edges k WHERE k.follower = a.follower AND k.followee = b.followee)
    GROUP BY ALL
)
SELECT user_id, suggested, common, row_number() OVER (PARTITION BY user_id ORDER BY common DESC, suggested)::int AS rnk
FROM found QUALIFY rnk <= 10
