-- Pay-receipt pairs of one transaction with the receipt within five seconds of the pay.
WITH p AS (
  SELECT DISTINCT seq, order_id, tx_id, ts FROM order_log WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''
), r AS (SELECT DISTINCT tx_id, pay_channel, ts FROM receipt_log)
SELECT p.tx_id, p.order_id, p.ts AS pay_ts, r.pay_channel, r.ts AS receipt_ts
FROM p JOIN r ON p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - INTERVAL 5 SECOND AND p.ts + INTERVAL 5 SECOND
