-- The typed raw tables as the inputs of the layers. Their repeated ids are copies, so arrival is moot.
chart AS (FROM game_sales),
games AS (SELECT *, 0 AS arrival FROM game_records),
readings AS (SELECT *, 0 AS arrival FROM popularity_records),
reading_types AS (FROM popularity_types),
winning_revisions AS (
    FROM sales_revisions
    WHERE sales_rank IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sales_rank ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
)
