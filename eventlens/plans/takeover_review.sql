-- Logins that succeed right after a burst of failures, and the shop events of the next 24 hours.
WITH e AS (SELECT DISTINCT seq, user_id, ip, event_type, ts FROM login_log),
numbered AS (
    SELECT *, event_type = 'fail' AS is_fail,
        count(*) FILTER (WHERE event_type <> 'fail') OVER (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run,
        lag(ts) OVER u AS prev_ts, lag(event_type) OVER u = 'fail' AS prev_fail
    FROM e WINDOW u AS (PARTITION BY user_id ORDER BY ts, seq)
),
runs AS (
    SELECT user_id, run, count(*) AS fails, max(ts) AS last_fail, bool_or(coalesce(prev_fail AND ts - prev_ts < INTERVAL 2 SECOND, false)) AS burst
    FROM numbered WHERE is_fail GROUP BY ALL
),
logins AS (
    SELECT s.seq AS login_seq, s.user_id, s.ts AS login_ts, s.ip, r.fails
    FROM numbered s JOIN runs r USING (user_id, run)
    WHERE s.event_type = 'success' AND r.burst AND s.ts - r.last_fail <= INTERVAL 1 MINUTE
),
b AS (SELECT DISTINCT seq, user_id, behavior, ts FROM user_behavior)
SELECT login_seq, l.user_id, login_ts, ip, fails, count(b.seq) AS events,
    count(*) FILTER (WHERE behavior = 'cart') AS carts, count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM logins l LEFT JOIN b ON b.user_id = l.user_id AND b.ts >= login_ts AND b.ts < login_ts + INTERVAL 24 HOUR
GROUP BY ALL
