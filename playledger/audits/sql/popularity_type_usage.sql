SELECT coalesce(t.id, r.popularity_type) AS popularity_type, t.id IS NOT NULL AS in_lookup,
    t.name AS type_name, popularity_source,
    replace(lower(coalesce(t.name, t.id::VARCHAR, r.popularity_type::VARCHAR)), ' ', '_') || '_score'
        AS score_column,
    count(DISTINCT r.id) AS reading_count,
    count(DISTINCT r.id) FILTER (NOT isnan(metric_value)) AS valued_count,
    count(DISTINCT game_id) AS game_count
FROM popularity_types t
FULL JOIN (FROM popularity_records WHERE popularity_type IS NOT NULL) r ON r.popularity_type = t.id
GROUP BY ALL
ORDER BY 1
