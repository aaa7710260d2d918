WITH peaks AS (
    SELECT popularity_type, game_id,
        date_trunc('month', make_timestamp(epoch_us(calculated_at)))::DATE AS month_start,
        max(metric_value) AS peak
    FROM popularity_records
    WHERE metric_value >= 0 AND isfinite(metric_value)
    GROUP BY ALL
)
SELECT p.popularity_type, p.month_start,
    row_number() OVER (
        PARTITION BY p.popularity_type, p.month_start
        ORDER BY p.peak - earlier.peak DESC, p.game_id)::INTEGER AS place,
    p.game_id, p.peak AS peak_value, earlier.peak AS previous_peak, p.peak - earlier.peak AS rise
FROM peaks p
JOIN peaks earlier ON p.popularity_type = earlier.popularity_type AND p.game_id = earlier.game_id
    AND p.month_start = earlier.month_start + INTERVAL 1 MONTH
WHERE p.peak > earlier.peak
QUALIFY place <= 10
