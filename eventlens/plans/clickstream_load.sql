WITH events AS (SELECT DISTINCT * FROM user_behavior),
named AS (
    SELECT item_id, min(category_id) AS category_id FROM user_behavior
    GROUP BY item_id HAVING count(DISTINCT category_id) = 1
),
clean AS (SELECT *, lower(trim(behavior, E' \t\n\x0b\f\r')) AS known FROM events)
SELECT CAST(c.ts AS DATE) AS day, c.seq, c.user_id, c.item_id, coalesce(c.category_id, n.category_id) AS category_id, c.known AS behavior, c.ts
FROM clean c LEFT JOIN named n ON c.item_id = n.item_id
WHERE c.known IN ('pv', 'cart', 'fav', 'buy')
