-- Distinct bits of the one-hash bitmap (seed 61, 2^29 bits) per tumbling UTC hour.
WITH v AS (
  SELECT (epoch_us(ts) // 3600000000 + 1) * 3600000000 AS end_us,
         list_reduce(list_transform(string_split(CAST(abs(user_id) AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)),
                     lambda h, c: (h * 61 + c) % 536870912, CAST(0 AS BIGINT)) AS bit
  FROM user_behavior WHERE behavior = 'pv'
)
SELECT make_timestamp(end_us) AS window_end, count(DISTINCT bit) AS uv FROM v GROUP BY end_us
