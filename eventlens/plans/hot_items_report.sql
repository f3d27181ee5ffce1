-- One printed block per window: time header, one line per top item, a rule of 40 '='.
WITH views AS (
  SELECT DISTINCT seq, item_id, ts FROM user_behavior WHERE behavior = 'pv'
), hits AS (
  SELECT item_id, (epoch_us(ts) // 300000000 + i) * 300000000 AS end_us
  FROM views, range(1, 13) AS r(i)
), counts AS (
  SELECT end_us, item_id, count(*) AS cnt FROM hits GROUP BY end_us, item_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY cnt DESC, item_id) AS rnk FROM counts
  QUALIFY rnk <= 3
)
SELECT make_timestamp(end_us) AS window_end,
       '时间：' || strftime(make_timestamp(end_us - 1000), '%Y-%m-%d %H:%M:%S.%g') || chr(10)
       || string_agg('No' || rnk || ':商品ID=' || item_id || '浏览量=' || cnt, chr(10) ORDER BY rnk)
       || chr(10) || repeat('=', 40) AS report
FROM ranked GROUP BY end_us
