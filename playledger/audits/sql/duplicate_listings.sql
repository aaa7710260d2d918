SELECT name, platform, count(*) AS row_count, count(DISTINCT listing) AS version_count,
    min(id) AS first_id, sum(global_sales)::BIGINT AS total_sales,
    (sum(global_sales) - max(global_sales))::BIGINT AS excess_sales
FROM silver_sales listing
WHERE name IS NOT NULL AND platform IS NOT NULL
GROUP BY name, platform
HAVING row_count >= 2
