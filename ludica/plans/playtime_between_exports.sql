WITH both_tables AS (
    SELECT user_id, item_id, playtime_forever, exported_at AT TIME ZONE 'UTC' AS moment FROM library_export
    UNION ALL
    SELECT user_id, item_id, playtime_forever, exported_at AT TIME ZONE 'UTC' FROM library_updates
), marked AS (
    SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) >= INTERVAL 1 MINUTE, true) AS begins
    FROM both_tables
), numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY user_id ORDER BY moment, begins DESC ROWS UNBOUNDED PRECEDING) AS export_no
    FROM marked
), exports AS (
    SELECT user_id, export_no, max(moment) AS moment FROM numbered GROUP BY ALL
), totals AS (
    SELECT user_id, TRY_CAST(item_id AS BIGINT) AS item_id, export_no, max(playtime_forever) AS total
    FROM numbered
    WHERE playtime_forever >= 0 AND regexp_full_match(item_id, '[0-9]+') AND TRY_CAST(item_id AS BIGINT) IS NOT NULL
    GROUP BY ALL
), played AS (
    SELECT t.user_id, t.item_id, t.export_no, t.total - coalesce(max(e.total), 0) AS minutes
    FROM totals t
    LEFT JOIN totals e ON e.user_id = t.user_id AND e.item_id = t.item_id AND e.export_no < t.export_no
    GROUP BY t.user_id, t.item_id, t.export_no, t.total
)
SELECT p.user_id, p.item_id, earlier.moment AS from_at, this.moment AS to_at, p.minutes
FROM played p
JOIN exports this ON this.user_id = p.user_id AND this.export_no = p.export_no
JOIN exports earlier ON earlier.user_id = p.user_id AND earlier.export_no = p.export_no - 1
WHERE p.minutes > 0
