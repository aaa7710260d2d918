SELECT publisher_name, count(*) AS titles_released,
    ceil(avg(global_sales))::BIGINT AS avg_sales_per_title
FROM facts
GROUP BY ALL
HAVING titles_released >= 5
ORDER BY avg_sales_per_title DESC
