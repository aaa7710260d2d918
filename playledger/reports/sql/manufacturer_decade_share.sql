SELECT *, 100 * total_sales::DOUBLE / sum(total_sales) OVER (PARTITION BY decade) AS decade_share
FROM (
    SELECT (year(release_date) // 10 * 10) || 's' AS decade, manufacturer, platform_category,
        count(*) AS fact_count, sum(global_sales)::BIGINT AS total_sales
    FROM facts JOIN hardware USING (platform_name)
    WHERE release_date IS NOT NULL
    GROUP BY ALL
)
