-- Viewers of every viewed item, and those who bought it at or after their first view.
WITH views AS (
    SELECT item_id, user_id, min(ts) AS first_view
    FROM user_actions
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY item_id, user_id
),
buyers AS (
    SELECT DISTINCT v.item_id, v.user_id
    FROM views v
    JOIN user_actions b ON b.item_id = v.item_id AND b.user_id = v.user_id AND b.behavior = 'buy' AND b.ts >= v.first_view
)
SELECT v.item_id, count(*) AS viewers, count(b.user_id) AS buyers, count(b.user_id) / count(*) AS conversion
FROM views v
LEFT JOIN buyers b USING (item_id, user_id)
GROUP BY v.item_id
