SELECT publisher_name,
    row_number() OVER (
        PARTITION BY publisher_name
        ORDER BY rating DESC, global_sales, game_name, platform_name, genre_name)::INTEGER AS place,
    game_name, platform_name, genre_name, rating, global_sales, genre_median
FROM (SELECT *, median(global_sales) OVER (PARTITION BY genre_name)::DOUBLE AS genre_median FROM facts)
WHERE rating > 0 AND isfinite(rating) AND global_sales < genre_median
QUALIFY place <= 3
