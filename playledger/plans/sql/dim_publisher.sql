SELECT row_number() OVER (ORDER BY publisher NULLS LAST) AS publisher_key, publisher AS publisher_name
FROM silver_sales
GROUP BY publisher
