SELECT score_name, count(score) AS fact_count,
    if(min(score) < max(score) AND min(global_sales) < max(global_sales),
       corr(score, global_sales), NULL) AS correlation
FROM (VALUES ('want_to_play_score'), ('played_score'), ('total_reviews_score')) wanted(score_name)
LEFT JOIN (
    FROM facts UNPIVOT (score FOR score_name IN (want_to_play_score, played_score, total_reviews_score))
) USING (score_name)
GROUP BY score_name
