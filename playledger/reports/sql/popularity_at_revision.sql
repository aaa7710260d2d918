SELECT revision_id, if(isnan(global_sales), NULL, global_sales) AS global_sales, b.id AS game_id,
    p.id AS reading_id, metric_value AS played_value,
    (epoch_us(revised_at) - epoch_us(calculated_at)) // 1000000 AS age_seconds
FROM sales_revisions
LEFT JOIN best_records b USING (name)
LEFT JOIN (
    FROM popularity_records
    WHERE isfinite(metric_value)
        AND popularity_type IN (SELECT id FROM popularity_types WHERE name = 'Played')
) p ON p.game_id = b.id AND calculated_at <= revised_at
WHERE withdrawn IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY revision_id ORDER BY calculated_at DESC, p.id DESC) = 1
