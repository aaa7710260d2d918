SELECT sales_rank, name, platform, if(isnan(sales_year), NULL, sales_year) AS sales_year, genre, publisher,
    if(isnan(COLUMNS('_sales$')), NULL, COLUMNS('_sales$')), failed_rules
FROM (SELECT unnest(input_row), failed_rules FROM judged_sales WHERE failed_rules <> '')
