SELECT id, name, platform, na_sales + eu_sales + jp_sales + other_sales AS regional_sales,
    global_sales, global_sales - regional_sales AS difference
FROM silver_sales
WHERE abs(difference) > 25000
