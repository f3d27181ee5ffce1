-- Status per order from its earliest create and earliest pay.
WITH o AS (
  SELECT order_id, min(CASE WHEN event_type = 'create' THEN ts END) AS create_ts,
         min(CASE WHEN event_type = 'pay' THEN ts END) AS pay_ts
  FROM order_log GROUP BY order_id
)
SELECT order_id, create_ts, pay_ts,
       CASE WHEN create_ts IS NULL THEN 'pay_without_create'
            WHEN pay_ts IS NULL THEN 'timeout'
            WHEN pay_ts >= create_ts + INTERVAL 15 MINUTE THEN 'paid_late'
            ELSE 'paid' END AS status
FROM o WHERE create_ts IS NOT NULL OR pay_ts IS NOT NULL
