WITH member_keys AS (
    SELECT DISTINCT
        dense_rank() OVER (ORDER BY name NULLS LAST) AS game_key,
        dense_rank() OVER (ORDER BY platform NULLS LAST) AS platform_key,
        dense_rank() OVER (ORDER BY genre NULLS LAST) AS genre_key,
        dense_rank() OVER (ORDER BY publisher NULLS LAST) AS publisher_key,
        name AS game_name, platform AS platform_name, genre AS genre_name, publisher AS publisher_name
    FROM silver_sales
)
SELECT member_keys.*, strftime(release_date, '%Y%m%d')::INTEGER AS release_date_key,
    na_sales, eu_sales, jp_sales, other_sales, global_sales,
    rating, rating_count, want_to_play_score, played_score, total_reviews_score
FROM member_keys JOIN facts USING (game_name, platform_name, genre_name, publisher_name)
