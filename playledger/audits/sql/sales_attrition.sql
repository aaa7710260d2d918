SELECT outcome, count(*) AS row_count,
    coalesce(sum(millions) FILTER (isfinite(millions)), 0) AS sales_millions
FROM (
    SELECT 'below_threshold' AS outcome, global_sales AS millions
    FROM game_sales
    WHERE global_sales IS NULL OR isnan(global_sales) OR global_sales < 1
    UNION ALL
    SELECT CASE WHEN failed_rules <> '' THEN 'failed_rule'
                WHEN s.name || platform || genre || publisher IS NULL THEN 'null_dimension'
                WHEN b.name IS NULL THEN 'no_metadata'
                WHEN first_release_date IS NULL THEN 'undated'
                ELSE 'in_scorecard' END,
        input_row.global_sales
    FROM judged_sales s LEFT JOIN best_records b ON s.name = b.name
)
GROUP BY outcome
