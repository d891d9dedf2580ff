-- The ten library names with the most total playtime; ties by name.
SELECT CAST(row_number() OVER (ORDER BY playtime_forever DESC NULLS LAST, item_name) AS INTEGER) AS rank,
       item_name, playtime_forever
FROM (SELECT item_name, sum(playtime_forever) AS playtime_forever
      FROM library_export
      WHERE item_id IS NOT NULL AND item_name IS NOT NULL
      GROUP BY item_name)
ORDER BY playtime_forever DESC NULLS LAST, item_name
LIMIT 10
