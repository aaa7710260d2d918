SELECT ceil(row_number() OVER (ORDER BY sum(global_sales) DESC, name) / 10)::BIGINT AS batch_no,
    name, sum(global_sales)::BIGINT AS total_sales
FROM silver_sales
WHERE name IS NOT NULL
GROUP BY name
