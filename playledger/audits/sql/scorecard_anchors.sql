SELECT score_name, min(amount) AS low_value, max(amount) AS high_value,
    first(game_name ORDER BY amount DESC, game_name) AS top_game,
    100 * (avg(amount) - low_value) / nullif(high_value - low_value, 0) AS mean_score
FROM (
    SELECT game_name, sum(global_sales)::DOUBLE AS commercial_score, max(rating) AS quality_score,
        max(want_to_play_score) AS pre_launch_hype, max(played_score) AS player_engagement
    FROM facts
    WHERE release_date IS NOT NULL
    GROUP BY game_name, genre_name, publisher_name, platform_name
)
UNPIVOT (amount FOR score_name IN (commercial_score, quality_score, pre_launch_hype, player_engagement))
GROUP BY score_name
