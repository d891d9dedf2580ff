-- Catalog ids that still have gaps after sparse rows are dropped, ids repaired and deduplicated, titles
-- filled from the url and blank texts nulled, with the names of the missing fields.
WITH feed AS (
    SELECT *
    FROM catalog_feed
    WHERE (CAST(id IS NOT NULL AS INT) + CAST(title IS NOT NULL AS INT) + CAST(url IS NOT NULL AS INT)
           + CAST(genres IS NOT NULL AS INT) + CAST(tags IS NOT NULL AS INT) + CAST(price IS NOT NULL AS INT)
           + CAST(release_date IS NOT NULL AS INT) + CAST(developer IS NOT NULL AS INT)
           + CAST(publisher IS NOT NULL AS INT) + CAST(app_name IS NOT NULL AS INT)
           + CAST(reviews_url IS NOT NULL AS INT) + CAST(specs IS NOT NULL AS INT)
           + CAST(early_access IS NOT NULL AS INT)) >= 5
), repaired AS (
    SELECT COALESCE(CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END,
                    CASE WHEN regexp_full_match(regexp_extract(url, '([0-9]+)', 1), '[0-9]+')
                         THEN TRY_CAST(regexp_extract(url, '([0-9]+)', 1) AS BIGINT) END) AS item_id,
           *
    FROM feed
), first_rows AS (
    SELECT * FROM repaired WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no) = 1
), titled AS (
    SELECT item_id,
           COALESCE(title, replace(replace(string_split(url, '/')[-2], '_', ' '), '  ', ' ')) AS title,
           url, genres, tags, price, release_date, developer
    FROM first_rows
), blanked AS (
    SELECT item_id,
           CASE WHEN title IN ('', ' ', '  ') THEN NULL ELSE title END AS title,
           CASE WHEN url IN ('', ' ', '  ') THEN NULL ELSE url END AS url,
           genres, tags,
           CASE WHEN price IN ('', ' ', '  ') THEN NULL ELSE price END AS price,
           CASE WHEN release_date IN ('', ' ', '  ') THEN NULL ELSE release_date END AS release_date,
           CASE WHEN developer IN ('', ' ', '  ') THEN NULL ELSE developer END AS developer
    FROM titled
), flagged AS (
    SELECT item_id AS id, url,
           list_filter([CASE WHEN title IS NULL THEN 'title' END,
                        CASE WHEN genres IS NULL THEN 'genres' END,
                        CASE WHEN tags IS NULL THEN 'tags' END,
                        CASE WHEN price IS NULL THEN 'price' END,
                        CASE WHEN release_date IS NULL OR starts_with(release_date, 'Soon')
                             THEN 'release_date' END,
                        CASE WHEN developer IS NULL THEN 'developer' END], lambda x: x IS NOT NULL) AS missing
    FROM blanked
)
SELECT id, url, missing FROM flagged WHERE len(missing) > 0
