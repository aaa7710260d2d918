SELECT *
FROM (
    SELECT id, name,
        'valid_' || unnest(['id', 'rating', 'rating_count',
                            'want_to_play_score', 'played_score', 'total_reviews_score']) AS rule_name,
        unnest([id, rating, rating_count, want_to_play_score, played_score, total_reviews_score]) AS bad_value
    FROM catalog_metadata
)
WHERE bad_value < 0 OR (rule_name = 'valid_id' AND bad_value = 0)
