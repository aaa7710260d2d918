SELECT *, (2000 * rated_count + record_count) // nullif(2 * record_count, 0) / 10 AS rated_pct
FROM (
    SELECT 'matched' AS stage, count(*) AS record_count,
        count(*) FILTER (NOT isnan(total_rating)) AS rated_count
    FROM game_records SEMI JOIN silver_sales USING (name)
    UNION ALL
    SELECT 'deduplicated', count(*), count(rating) FROM best_records SEMI JOIN silver_sales USING (name)
)
