SELECT DISTINCT name, r.id, b.id AS chosen_id,
    CASE WHEN r.id = b.id THEN 'chosen'
         WHEN b.rating IS NOT NULL AND coalesce(isnan(r.total_rating), true) THEN 'unrated'
         WHEN r.first_release_date > b.first_release_date THEN 'later_release'
         WHEN r.first_release_date IS NULL AND b.first_release_date IS NOT NULL THEN 'undated'
         ELSE 'higher_id' END AS outcome
FROM game_records r JOIN bronze_metadata b USING (name)
