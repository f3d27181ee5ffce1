-- Paid or timed out at create + 15 minutes, from the earliest create and pay of each order.
WITH o AS (
  SELECT order_id, min(CASE WHEN event_type = 'create' THEN ts END) AS create_ts,
         min(CASE WHEN event_type = 'pay' THEN ts END) AS pay_ts
  FROM order_log GROUP BY order_id
)
SELECT order_id, create_ts + INTERVAL 15 MINUTE AS deadline,
       CASE WHEN pay_ts IS NOT NULL AND pay_ts <= create_ts + INTERVAL 15 MINUTE THEN 'paid' ELSE 'timeout' END AS status
FROM o WHERE create_ts IS NOT NULL AND (pay_ts IS NULL OR pay_ts >= create_ts)
