-- The ten users with the most library rows; ties by user_id.
SELECT CAST(row_number() OVER (ORDER BY items DESC, user_id) AS INTEGER) AS rank, user_id, items
FROM (SELECT user_id, count(*) AS items FROM library_export WHERE item_id IS NOT NULL GROUP BY user_id)
ORDER BY items DESC, user_id
LIMIT 10
