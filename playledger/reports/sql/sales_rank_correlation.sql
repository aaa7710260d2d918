WITH titles AS (
    SELECT game_name, rating, want_to_play_score, played_score, total_reviews_score,
        sum(global_sales) AS units
    FROM facts
    GROUP BY ALL
),
ranked AS (
    SELECT measure_name,
        rank() OVER (PARTITION BY measure_name ORDER BY amount)
            + (count(*) OVER (PARTITION BY measure_name, amount) - 1) / 2 AS x,
        rank() OVER (PARTITION BY measure_name ORDER BY units)
            + (count(*) OVER (PARTITION BY measure_name, units) - 1) / 2 AS y
    FROM titles
    UNPIVOT (amount FOR measure_name IN (rating, want_to_play_score, played_score, total_reviews_score))
    WHERE amount > 0
)
SELECT measure_name, count(x) AS game_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS spearman
FROM (VALUES ('rating'), ('want_to_play_score'), ('played_score'), ('total_reviews_score')) wanted(measure_name)
LEFT JOIN ranked USING (measure_name)
GROUP BY measure_name
