SELECT sales_rank, name, platform, if(isnan(sales_year), NULL, sales_year) AS sales_year, genre, publisher,
    if(isnan(COLUMNS('_sales$')), NULL, COLUMNS('_sales$')), revision_id
FROM (
    FROM game_sales ANTI JOIN winning_revisions USING (sales_rank)
    UNION ALL BY NAME
    FROM winning_revisions WHERE withdrawn IS NOT TRUE
)
