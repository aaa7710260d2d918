SELECT publisher_name, count(*) AS fact_count, count(DISTINCT game_name) AS game_count,
    sum(global_sales)::BIGINT AS total_sales, median(global_sales)::DOUBLE AS median_sales,
    100 * count(*) FILTER (global_sales > 5000000) / count(*) AS hit_pct,
    first(genre_name ORDER BY genre_units DESC, genre_name) AS top_genre,
    rank() OVER (ORDER BY sum(global_sales) DESC) AS market_rank
FROM (
    SELECT *, sum(global_sales) OVER (PARTITION BY publisher_name, genre_name) AS genre_units
    FROM facts
)
GROUP BY publisher_name
