SELECT b.game_id, b.name,
    replace(lower(coalesce(t.name, popularity_type::VARCHAR)), ' ', '_') || '_score' AS score_column,
    first(metric_value ORDER BY r.id) AS first_value, last(metric_value ORDER BY r.id) AS last_value
FROM bronze_metadata b
JOIN popularity_records r USING (game_id)
LEFT JOIN popularity_types t ON t.id = popularity_type
WHERE popularity_type IS NOT NULL AND NOT isnan(metric_value)
GROUP BY ALL
HAVING first_value <> last_value
