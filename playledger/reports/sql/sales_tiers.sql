SELECT CASE WHEN global_sales < 1700000 THEN 'low' WHEN global_sales <= 5000000 THEN 'mid'
            ELSE 'high' END AS tier,
    count(*) AS title_count, sum(global_sales)::BIGINT AS total_sales,
    100 * sum(global_sales) / (SELECT sum(global_sales) FROM facts) AS sales_share
FROM facts
GROUP BY tier
