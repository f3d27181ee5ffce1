-- Top five requested URLs per ten-minute window sliding by five seconds.
WITH f AS (
  SELECT line_no, string_split(value, ' ') AS p FROM access_lines
), req AS (
  SELECT trim(p[7], ' ' || chr(9) || chr(10) || chr(13)) AS url,
         try_strptime(trim(p[4], ' ' || chr(9) || chr(10) || chr(13)), '%d/%m/%Y:%H:%M:%S') AS ts
  FROM f WHERE len(p) >= 7
), hits AS (
  SELECT url, (epoch_us(ts) // 5000000 + i) * 5000000 AS end_us
  FROM req, range(1, 121) AS r(i) WHERE ts IS NOT NULL
), counts AS (
  SELECT end_us, url, count(*) AS cnt FROM hits GROUP BY end_us, url
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY cnt DESC, url) AS rnk FROM counts
)
SELECT make_timestamp(end_us) AS window_end, url, cnt, CAST(rnk AS INTEGER) AS rnk
FROM ranked WHERE rnk <= 5
