SELECT row_number() OVER (ORDER BY name NULLS LAST) AS game_key, name AS game_name
FROM silver_sales
GROUP BY name
