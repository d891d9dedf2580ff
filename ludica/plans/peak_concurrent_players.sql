WITH sessions AS (
    SELECT TRY_CAST(item_id AS BIGINT) AS item_id, user_id, started_at AT TIME ZONE 'UTC' AS a,
           started_at AT TIME ZONE 'UTC' + to_minutes(minutes) AS b
    FROM play_sessions
    WHERE minutes > 0 AND regexp_full_match(item_id, '[0-9]+') AND TRY_CAST(item_id AS BIGINT) IS NOT NULL
), moments AS (
    SELECT item_id, a AS moment FROM sessions
    UNION
    SELECT item_id, unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY))
    FROM sessions
), present AS (
    SELECT m.item_id, m.moment, count(DISTINCT s.user_id) AS players
    FROM moments m JOIN sessions s ON s.item_id = m.item_id AND s.a <= m.moment AND m.moment < s.b
    GROUP BY ALL
)
SELECT item_id, moment::DATE AS day, players, moment AS reached_at
FROM present
QUALIFY row_number() OVER (PARTITION BY item_id, moment::DATE ORDER BY players DESC, moment) = 1
