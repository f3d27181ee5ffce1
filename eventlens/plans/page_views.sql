-- Views per tumbling UTC hour.
WITH views AS (SELECT DISTINCT seq, ts FROM user_behavior WHERE behavior = 'pv')
SELECT make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end, count(*) AS pv
FROM views GROUP BY 1
