WITH periods AS (
    SELECT *, unnest([coalesce((year(release_date) // 10 * 10) || 's', 'Undated'), 'All']) AS period
    FROM facts
),
titles AS (
    SELECT period, avg(rating) FILTER (rating > 0 AND isfinite(rating)) AS mean_rating,
        first(game_name ORDER BY units DESC, game_name) AS top_game
    FROM (SELECT period, game_name, rating, sum(global_sales) AS units FROM periods GROUP BY ALL)
    GROUP BY period
)
SELECT period, count(*) AS fact_count, count(DISTINCT game_name) AS game_count,
    count(DISTINCT publisher_name) AS publisher_count, sum(global_sales)::BIGINT AS total_sales,
    mean_rating, top_game
FROM periods JOIN titles USING (period)
GROUP BY ALL
