-- Clicks per province, one-hour windows sliding by five seconds.
WITH clicks AS (SELECT DISTINCT seq, province, ts FROM ad_click_log), hits AS (
  SELECT province, (epoch_us(ts) // 5000000 + i) * 5000000 AS end_us FROM clicks, range(1, 721) AS r(i)
)
SELECT make_timestamp(end_us) AS window_end, province, count(*) AS cnt FROM hits GROUP BY end_us, province
