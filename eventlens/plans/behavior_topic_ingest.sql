-- Typed behaviour rows from the good messages of topic 'hotitems'.
WITH m AS (
  SELECT partition, "offset", list_transform(string_split(value, ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13))) AS f
  FROM send_log WHERE topic = 'hotitems' AND "offset" IS NOT NULL
)
SELECT partition, "offset", CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id,
       CAST(f[3] AS INTEGER) AS category_id, f[4] AS behavior, to_timestamp(CAST(f[5] AS BIGINT)) AS ts
FROM m
WHERE len(f) >= 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
