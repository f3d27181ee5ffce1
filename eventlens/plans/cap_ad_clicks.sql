-- The first hundred clicks per user, ad and UTC day in (ts, seq) order.
WITH clicks AS (SELECT DISTINCT seq, user_id, ad_id, province, city, ts FROM ad_click_log), n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, CAST(ts AS DATE) ORDER BY ts, seq) AS n FROM clicks
)
SELECT seq, user_id, ad_id, province, city, ts FROM n WHERE n <= 100
