-- One warning per user, ad and UTC day with more than a hundred clicks: the 101st click.
WITH clicks AS (SELECT DISTINCT seq, user_id, ad_id, ts FROM ad_click_log), n AS (
  SELECT *, CAST(ts AS DATE) AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, CAST(ts AS DATE) ORDER BY ts, seq) AS n FROM clicks
)
SELECT user_id, ad_id, day, ts, seq FROM n WHERE n = 101
