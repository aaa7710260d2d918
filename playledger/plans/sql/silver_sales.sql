SELECT * FROM silver_sales ORDER BY id
