-- Latest 'name' cells of every row and family.
WITH puts AS (
  SELECT * FROM cell_puts WHERE op = 'put' AND row_key IS NOT NULL AND family IS NOT NULL
    AND qualifier IS NOT NULL AND version IS NOT NULL AND value IS NOT NULL
), latest AS (
  SELECT row_key, family, qualifier, version, arg_max(value, seq) AS value, max(seq) AS seq
  FROM puts GROUP BY row_key, family, qualifier, version
), dels AS (
  SELECT row_key, family, qualifier, seq, coalesce(version, 9223372036854775807) AS dv
  FROM cell_puts WHERE op = 'delete' AND row_key IS NOT NULL AND family IS NOT NULL
), alive AS (
  SELECT l.* FROM latest l WHERE NOT EXISTS (
    SELECT 1 FROM dels d WHERE d.row_key = l.row_key AND d.family = l.family
      AND (d.qualifier IS NULL OR d.qualifier = l.qualifier) AND d.seq > l.seq AND l.version <= d.dv)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rn FROM alive
)
SELECT row_key, family, qualifier, version, value FROM ranked WHERE rn <= 1 AND qualifier = 'name'
