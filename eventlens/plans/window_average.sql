-- Mean view time (epoch seconds) per item and one-hour window sliding by five minutes.
WITH views AS (
  SELECT DISTINCT seq, item_id, ts FROM user_behavior WHERE behavior = 'pv'
), hits AS (
  SELECT item_id, epoch_us(ts) AS us, (epoch_us(ts) // 300000000 + i) * 300000000 AS end_us
  FROM views, range(1, 13) AS r(i)
)
SELECT make_timestamp(end_us) AS window_end, item_id, count(*) AS cnt,
       CAST(sum(CAST(us AS HUGEINT)) AS DOUBLE) / count(*) / 1000000.0 AS avg_ts
FROM hits GROUP BY end_us, item_id
