-- Visits of each user: a pause of more than thirty minutes starts a new one.
WITH events AS (
  SELECT DISTINCT seq, user_id, behavior, ts FROM user_behavior
), marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, seq) > INTERVAL 30 MINUTE,
                     ts IS NOT NULL) AS starts
  FROM events
), numbered AS (
  SELECT *, sum(starts::INTEGER) OVER (
    PARTITION BY user_id ORDER BY ts NULLS FIRST, seq ROWS UNBOUNDED PRECEDING) AS visit
  FROM marked
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys
FROM numbered GROUP BY user_id, visit
