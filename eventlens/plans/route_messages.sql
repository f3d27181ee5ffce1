-- Delivered messages re-sent to topic 'first', partition 1.
SELECT 'first' AS topic, CAST(1 AS INTEGER) AS partition, key, value FROM send_log WHERE "offset" IS NOT NULL
