WITH offers AS (
    SELECT 1 AS attempt_no, * FROM bronze_metadata
    UNION ALL
    SELECT 2, * FROM catalog_metadata
),
attempts AS (
    SELECT attempt_no, count(name) AS offered_rows,
        count(*) FILTER (id <= 0 OR least(
            rating, rating_count, want_to_play_score, played_score, total_reviews_score) < 0
        ) AS invalid_rows
    FROM (VALUES (1), (2)) numbers(attempt_no) LEFT JOIN offers USING (attempt_no)
    GROUP BY attempt_no
)
SELECT *, invalid_rows = 0 AS published,
    coalesce(last_value(if(invalid_rows = 0, offered_rows, NULL) IGNORE NULLS)
             OVER (ORDER BY attempt_no), 0) AS stored_rows
FROM attempts
