-- Top three viewed items per one-hour window sliding by five minutes.
WITH views AS (
  SELECT DISTINCT seq, item_id, ts FROM user_behavior WHERE behavior = 'pv'
), hits AS (
  SELECT item_id, (epoch_us(ts) // 300000000 + i) * 300000000 AS end_us
  FROM views, range(1, 13) AS r(i)
), counts AS (
  SELECT end_us, item_id, count(*) AS cnt FROM hits GROUP BY end_us, item_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY cnt DESC, item_id) AS rnk FROM counts
)
SELECT make_timestamp(end_us) AS window_end, item_id, cnt, CAST(rnk AS INTEGER) AS rnk
FROM ranked WHERE rnk <= 3
