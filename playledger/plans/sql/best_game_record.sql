SELECT id, name, first_release_date, total_rating, total_rating_count, candidate_count
FROM best_records
JOIN (SELECT name, count(DISTINCT id) AS candidate_count FROM game_records GROUP BY name) USING (name)
