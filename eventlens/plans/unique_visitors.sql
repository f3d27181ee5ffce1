-- Distinct viewing users per tumbling UTC hour.
SELECT make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
