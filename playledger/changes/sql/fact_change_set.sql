WITH both_charts AS (
    SELECT *, -1 AS sign FROM game_sales
    UNION ALL BY NAME
    SELECT *, 1 AS sign FROM game_sales ANTI JOIN winning_revisions USING (sales_rank)
    UNION ALL BY NAME
    SELECT *, 1 AS sign FROM winning_revisions WHERE withdrawn IS NOT TRUE
)
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS row_change
FROM (
    SELECT name AS game_name, platform AS platform_name, genre AS genre_name,
        publisher AS publisher_name, TRY_CAST(trunc(COLUMNS('_sales$') * 1e6) AS BIGINT), sign
    FROM both_charts
    WHERE sales_rank > 0 AND both_charts.global_sales >= 1 AND sales_year BETWEEN 1000 AND 9999
        AND sales_year = floor(sales_year) AND name IN (SELECT name FROM game_records)
)
WHERE game_name || platform_name || genre_name || publisher_name IS NOT NULL AND COLUMNS('_sales$') >= 0
GROUP BY ALL
HAVING row_change <> 0
