-- Order status with the earliest receipt confirming the order's earliest pay.
WITH o AS (
  SELECT order_id, min(CASE WHEN event_type = 'create' THEN ts END) AS create_ts,
         min(CASE WHEN event_type = 'pay' THEN ts END) AS pay_ts
  FROM order_log GROUP BY order_id
), s AS (
  SELECT order_id, create_ts, pay_ts,
         CASE WHEN create_ts IS NULL THEN 'pay_without_create' WHEN pay_ts IS NULL THEN 'timeout'
              WHEN pay_ts >= create_ts + INTERVAL 15 MINUTE THEN 'paid_late' ELSE 'paid' END AS status
  FROM o WHERE create_ts IS NOT NULL OR pay_ts IS NOT NULL
), fp AS (
  SELECT order_id, arg_min(tx_id, (epoch_us(ts), seq)) AS tx_id, min(ts) AS ts
  FROM order_log WHERE event_type = 'pay' GROUP BY order_id
), c AS (
  SELECT fp.order_id, min(r.ts) AS receipt_ts FROM fp JOIN (SELECT DISTINCT tx_id, ts FROM receipt_log) r
    ON fp.tx_id = r.tx_id AND r.ts BETWEEN fp.ts - INTERVAL 5 SECOND AND fp.ts + INTERVAL 5 SECOND
  WHERE fp.tx_id <> '' GROUP BY fp.order_id
)
SELECT s.*, c.receipt_ts, c.receipt_ts IS NOT NULL AS confirmed FROM s LEFT JOIN c USING (order_id)
