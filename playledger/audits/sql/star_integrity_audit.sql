WITH counts AS (
    SELECT 'dim_date' AS dimension_name, (SELECT count(*) FROM calendar_days) AS member_count,
        0 AS null_members, count(DISTINCT release_date) AS used, count(release_date) AS linked_facts
    FROM facts
    UNION ALL
    SELECT 'dim_game', count(DISTINCT [name]), count(DISTINCT [name]) - count(DISTINCT name),
        (SELECT count(DISTINCT game_name) FROM facts), (SELECT count(*) FROM facts)
    FROM silver_sales
    UNION ALL
    SELECT 'dim_genre', count(DISTINCT [genre]), count(DISTINCT [genre]) - count(DISTINCT genre),
        (SELECT count(DISTINCT genre_name) FROM facts), (SELECT count(*) FROM facts)
    FROM silver_sales
    UNION ALL
    SELECT 'dim_platform', count(DISTINCT [platform]), count(DISTINCT [platform]) - count(DISTINCT platform),
        (SELECT count(DISTINCT platform_name) FROM facts), (SELECT count(*) FROM facts)
    FROM silver_sales
    UNION ALL
    SELECT 'dim_publisher', count(DISTINCT [publisher]), count(DISTINCT [publisher]) - count(DISTINCT publisher),
        (SELECT count(DISTINCT publisher_name) FROM facts), (SELECT count(*) FROM facts)
    FROM silver_sales
)
SELECT dimension_name, member_count, null_members, member_count - used AS unused_members,
    0::BIGINT AS duplicate_keys, linked_facts,
    (SELECT count(*) FROM facts) - linked_facts AS keyless_facts, 0::BIGINT AS orphan_facts
FROM counts
