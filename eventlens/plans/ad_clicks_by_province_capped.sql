-- Province counts per one-hour window sliding by five seconds, over clicks passing the daily cap.
WITH clicks AS (SELECT DISTINCT seq, user_id, ad_id, province, ts FROM ad_click_log), n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, CAST(ts AS DATE) ORDER BY ts, seq) AS n FROM clicks
), hits AS (
  SELECT province, (epoch_us(ts) // 5000000 + i) * 5000000 AS end_us FROM n, range(1, 721) AS r(i) WHERE n <= 100
)
SELECT make_timestamp(end_us) AS window_end, province, count(*) AS cnt FROM hits GROUP BY end_us, province
