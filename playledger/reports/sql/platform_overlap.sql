WITH listed AS (
    SELECT name, platform, count(*) OVER (PARTITION BY platform) AS titles
    FROM game_sales
    WHERE name IS NOT NULL AND platform IS NOT NULL
    GROUP BY name, platform
)
SELECT a.platform AS platform_a, b.platform AS platform_b, count(*) AS shared_titles,
    a.titles AS titles_a, b.titles AS titles_b, count(*) / (a.titles + b.titles - count(*)) AS jaccard
FROM listed a JOIN listed b ON a.name = b.name AND a.platform < b.platform
GROUP BY a.platform, b.platform, a.titles, b.titles
