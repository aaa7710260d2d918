SELECT 'bronze' AS layer, 'bronze_sales' AS table_name, count(*) AS row_count,
    NULL::BIGINT AS global_units
FROM game_sales
UNION ALL SELECT 'silver', 'silver_sales', count(*), coalesce(sum(global_sales), 0)::BIGINT FROM silver_sales
UNION ALL SELECT 'bronze', 'bronze_metadata', count(*), NULL FROM bronze_metadata
UNION ALL SELECT 'silver', 'silver_metadata', count(*), NULL FROM silver_metadata
UNION ALL SELECT 'gold', 'dim_date', count(*), NULL FROM calendar_days
UNION ALL SELECT 'gold', 'dim_platform', count(DISTINCT [platform]), NULL FROM silver_sales
UNION ALL SELECT 'gold', 'dim_genre', count(DISTINCT [genre]), NULL FROM silver_sales
UNION ALL SELECT 'gold', 'dim_publisher', count(DISTINCT [publisher]), NULL FROM silver_sales
UNION ALL SELECT 'gold', 'dim_game', count(DISTINCT [name]), NULL FROM silver_sales
UNION ALL SELECT 'gold', 'fact_game_stats', count(*), coalesce(sum(global_sales), 0)::BIGINT FROM facts
UNION ALL SELECT 'gold', 'game_performance', count(*), NULL FROM scorecard
