SELECT genre_name, if(rating = 0, NULL, least(floor(rating / 10) * 10, 90))::INTEGER AS rating_band,
    count(*) AS game_count, avg(want_to_play_score) AS mean_hype, avg(played_score) AS mean_played,
    mean_played / nullif(mean_hype, 0) AS played_per_hype, sum(units)::BIGINT AS total_sales
FROM (
    SELECT genre_name, game_name, rating, want_to_play_score, played_score, sum(global_sales) AS units
    FROM facts
    GROUP BY ALL
)
GROUP BY genre_name, rating_band
