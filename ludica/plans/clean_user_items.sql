-- Library rows with an item, typed ids (null unless all digits), repeats kept.
SELECT user_id,
       CASE WHEN regexp_full_match(item_id, '[0-9]+') THEN TRY_CAST(item_id AS BIGINT) END AS id,
       item_name,
       playtime_forever
FROM library_export
WHERE item_id IS NOT NULL
