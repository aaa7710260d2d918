WITH timed AS (
    SELECT DISTINCT r.id, game_id, g.name, t.name AS type_name, metric_value,
        epoch_us(calculated_at) - first_release_date::HUGEINT * 1000000 AS micros
    FROM popularity_records r
    JOIN popularity_types t ON t.id = popularity_type
    JOIN game_records g ON g.id = game_id
    WHERE metric_value >= 0 AND isfinite(metric_value)
)
SELECT game_id, name,
    count(*) FILTER (micros < 0) AS hype_count, count(*) FILTER (micros >= 0) AS play_count,
    avg(metric_value) FILTER (micros < 0) AS mean_hype,
    avg(metric_value) FILTER (micros >= 0) AS mean_played,
    mean_played / nullif(mean_hype, 0) AS conversion
FROM timed
WHERE (type_name = 'Want to Play' AND micros >= -720 * 3600000000 AND micros < 0)
    OR (type_name = 'Played' AND micros >= 0 AND micros < 720 * 3600000000)
GROUP BY game_id, name
