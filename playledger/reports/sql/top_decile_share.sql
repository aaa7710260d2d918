SELECT 100 * sum(global_sales) FILTER (place <= ceil(listings / 10)) / sum(global_sales)
    AS top_10pct_sales_share
FROM (
    SELECT global_sales, row_number() OVER (ORDER BY global_sales DESC) AS place,
        count(*) OVER () AS listings
    FROM facts
)
