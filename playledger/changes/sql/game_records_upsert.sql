WITH stored AS (SELECT DISTINCT * FROM game_records),
fetched AS (
    SELECT id, name, first_release_date, total_rating, total_rating_count
    FROM fetched_games
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, record_no DESC) = 1
)
SELECT *, 'kept' AS change_type FROM stored ANTI JOIN fetched USING (id)
UNION ALL SELECT *, 'inserted' FROM fetched ANTI JOIN stored USING (id)
UNION ALL SELECT *, 'unchanged' FROM (FROM fetched INTERSECT FROM stored)
UNION ALL SELECT *, 'updated' FROM (FROM fetched EXCEPT FROM stored) SEMI JOIN stored USING (id)
