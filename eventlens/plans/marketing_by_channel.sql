-- Promotion events per channel and behavior, one-hour windows sliding by ten seconds.
WITH hits AS (
  SELECT channel, behavior, (epoch_us(ts) // 10000000 + i) * 10000000 AS end_us
  FROM marketing_events, range(1, 361) AS r(i) WHERE behavior <> 'UNINSTALL'
)
SELECT make_timestamp(end_us - 3600000000) AS window_start, make_timestamp(end_us) AS window_end,
       channel, behavior, count(*) AS cnt
FROM hits GROUP BY end_us, channel, behavior
