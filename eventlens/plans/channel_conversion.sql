-- Users per channel who clicked, then downloaded, then installed, then uninstalled.
WITH clicked AS (
  SELECT user_id, channel, min(ts) AS at FROM marketing_events
  WHERE behavior = 'CLICK' AND user_id IS NOT NULL GROUP BY ALL
), downloaded AS (
  SELECT e.user_id, e.channel, min(e.ts) AS at FROM marketing_events e JOIN clicked s
  ON e.user_id = s.user_id AND e.channel IS NOT DISTINCT FROM s.channel AND e.ts >= s.at
  WHERE behavior = 'DOWNLOAD' GROUP BY ALL
), installed AS (
  SELECT e.user_id, e.channel, min(e.ts) AS at FROM marketing_events e JOIN downloaded s
  ON e.user_id = s.user_id AND e.channel IS NOT DISTINCT FROM s.channel AND e.ts >= s.at
  WHERE behavior = 'INSTALL' GROUP BY ALL
), uninstalled AS (
  SELECT e.user_id, e.channel, min(e.ts) AS at FROM marketing_events e JOIN installed s
  ON e.user_id = s.user_id AND e.channel IS NOT DISTINCT FROM s.channel AND e.ts >= s.at
  WHERE behavior = 'UNINSTALL' GROUP BY ALL
), steps AS (
  SELECT channel, 1 AS step FROM clicked UNION ALL SELECT channel, 2 FROM downloaded
  UNION ALL SELECT channel, 3 FROM installed UNION ALL SELECT channel, 4 FROM uninstalled
)
SELECT channel, count(*) FILTER (step = 1) AS clicked, count(*) FILTER (step = 2) AS downloaded,
       count(*) FILTER (step = 3) AS installed, count(*) FILTER (step = 4) AS uninstalled
FROM steps GROUP BY channel
