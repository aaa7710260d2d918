SELECT genre_name, sum(global_sales)::BIGINT AS total_sales
FROM facts
GROUP BY ALL
ORDER BY total_sales DESC
