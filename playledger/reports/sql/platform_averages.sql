SELECT platform_name, ceil(avg(global_sales))::BIGINT AS avg_sales_per_game, count(*) AS title_count
FROM facts
GROUP BY ALL
ORDER BY avg_sales_per_game DESC
