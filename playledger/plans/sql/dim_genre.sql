SELECT row_number() OVER (ORDER BY genre NULLS LAST) AS genre_key, genre AS genre_name
FROM silver_sales
GROUP BY genre
