-- Each create with the first later pay of its order, matched when less than fifteen minutes later.
WITH e AS (SELECT DISTINCT seq, order_id, event_type, ts FROM order_log WHERE event_type IN ('create', 'pay')), n AS (
  SELECT *, last(CASE WHEN event_type = 'pay' THEN ts END IGNORE NULLS) OVER (
           PARTITION BY order_id ORDER BY ts DESC, seq DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS next_pay
  FROM e
)
SELECT order_id, seq AS create_seq, ts AS create_ts,
       CASE WHEN next_pay IS NOT NULL AND epoch_us(next_pay) < epoch_us(ts) + 900000000 THEN next_pay END AS pay_ts,
       CASE WHEN next_pay IS NOT NULL AND epoch_us(next_pay) < epoch_us(ts) + 900000000 THEN 'matched' ELSE 'timeout' END AS status
FROM n WHERE event_type = 'create'
