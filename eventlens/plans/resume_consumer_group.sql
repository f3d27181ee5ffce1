-- Messages that consumer group 'bigdata' has not processed: from its last commit in each partition on, or all.
WITH positions AS (
  SELECT topic, partition, arg_max("offset", seq) AS position FROM offset_commits
  WHERE group_id = 'bigdata' GROUP BY topic, partition
)
SELECT m.topic, m.partition, m."offset", m.key, m.value, m.ts
FROM send_log m LEFT JOIN positions p ON m.topic = p.topic AND m.partition = p.partition
WHERE m."offset" IS NOT NULL AND m."offset" >= coalesce(p.position, m."offset")
