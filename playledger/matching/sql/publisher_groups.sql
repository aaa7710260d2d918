WITH RECURSIVE links AS (
    SELECT DISTINCT a.publisher AS one, b.publisher AS other
    FROM game_sales a JOIN game_sales b ON a.name = b.name AND a.publisher <> b.publisher
),
reach AS (
    SELECT DISTINCT publisher AS origin, publisher FROM game_sales WHERE publisher IS NOT NULL
    UNION
    SELECT origin, other FROM reach JOIN links ON one = publisher AND other > origin
)
SELECT publisher, min(origin) AS group_name, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY publisher
