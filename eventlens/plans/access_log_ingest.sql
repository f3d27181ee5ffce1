-- Typed requests from the good lines of the web-server log.
WITH f AS (
  SELECT line_no, string_split(value, ' ') AS p FROM access_lines
), t AS (
  SELECT line_no, p,
         CASE WHEN len(p) >= 7 THEN try_strptime(trim(p[4], ' ' || chr(9) || chr(10) || chr(13)), '%d/%m/%Y:%H:%M:%S') END AS ts
  FROM f
)
SELECT line_no,
       trim(p[1], ' ' || chr(9) || chr(10) || chr(13)) AS ip,
       trim(p[2], ' ' || chr(9) || chr(10) || chr(13)) AS user_id,
       ts,
       trim(p[6], ' ' || chr(9) || chr(10) || chr(13)) AS method,
       trim(p[7], ' ' || chr(9) || chr(10) || chr(13)) AS url
FROM t WHERE ts IS NOT NULL
