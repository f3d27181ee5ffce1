-- Succeeded and failed sends.
SELECT count(*) FILTER (WHERE "offset" IS NOT NULL) AS success, count(*) FILTER (WHERE "offset" IS NULL) AS error FROM send_log
