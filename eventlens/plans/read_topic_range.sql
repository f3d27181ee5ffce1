-- Messages of topic 'sensor', partition 0, from offset 2 on.
SELECT topic, partition, "offset", key, value, ts FROM send_log
WHERE "offset" IS NOT NULL AND topic = 'sensor' AND partition = 0 AND "offset" >= 2
