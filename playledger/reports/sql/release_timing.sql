SELECT genre_name, month(release_date)::INTEGER AS release_month,
    isodow(release_date) >= 6 AS is_weekend, count(*) AS fact_count,
    avg(global_sales) AS mean_sales, avg(global_sales) / max(genre_mean) AS genre_index
FROM (
    SELECT *, avg(global_sales) OVER (PARTITION BY genre_name) AS genre_mean
    FROM facts
    WHERE release_date IS NOT NULL
)
GROUP BY ALL
