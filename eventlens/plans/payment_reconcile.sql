-- Matched pay-receipt pairs, pays without a receipt in time, receipts without a pay in time.
WITH p AS (
  SELECT DISTINCT seq, order_id, tx_id, ts FROM order_log WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''
), r AS (SELECT DISTINCT tx_id, pay_channel, ts FROM receipt_log)
SELECT p.tx_id, p.order_id, p.ts AS pay_ts, r.pay_channel, r.ts AS receipt_ts, 'matched' AS status
FROM p JOIN r ON p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - INTERVAL 5 SECOND AND p.ts + INTERVAL 5 SECOND
UNION ALL
SELECT p.tx_id, p.order_id, p.ts, NULL, NULL, 'unmatched_pay' FROM p
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.tx_id = p.tx_id AND r.ts BETWEEN p.ts - INTERVAL 5 SECOND AND p.ts + INTERVAL 5 SECOND)
UNION ALL
SELECT r.tx_id, NULL, NULL, r.pay_channel, r.ts, 'unmatched_receipt' FROM r
WHERE NOT EXISTS (SELECT 1 FROM p WHERE r.tx_id = p.tx_id AND r.ts BETWEEN p.ts - INTERVAL 5 SECOND AND p.ts + INTERVAL 5 SECOND)
