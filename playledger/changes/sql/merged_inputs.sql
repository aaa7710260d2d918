-- The inputs of the layers once all corrections and fetched records are merged into the raw tables.
winning_revisions AS (
    FROM sales_revisions
    WHERE sales_rank IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sales_rank ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
),
chart AS (
    FROM game_sales ANTI JOIN winning_revisions USING (sales_rank)
    UNION ALL BY NAME
    FROM winning_revisions WHERE withdrawn IS NOT TRUE
),
newest_records AS (
    SELECT id, name, first_release_date, total_rating, total_rating_count
    FROM fetched_games
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, record_no DESC) = 1
),
games AS (
    SELECT *, 0 AS arrival
    FROM (FROM game_records ANTI JOIN newest_records USING (id) UNION ALL BY NAME FROM newest_records)
),
readings AS (SELECT *, 0 AS arrival FROM popularity_records),
reading_types AS (FROM popularity_types)
