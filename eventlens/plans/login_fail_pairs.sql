-- Adjacent events of a user in (ts, seq) order, both 'fail', less than two seconds apart.
WITH e AS (SELECT DISTINCT seq, user_id, event_type, ts FROM login_log), p AS (
  SELECT *, lag(event_type) OVER w AS prev_type, lag(ts) OVER w AS prev_ts, lag(seq) OVER w AS prev_seq
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
)
SELECT user_id, prev_ts AS first_ts, ts AS last_ts, prev_seq AS first_seq, seq AS last_seq
FROM p WHERE event_type = 'fail' AND prev_type = 'fail' AND epoch_us(ts) - epoch_us(prev_ts) < 2000000
