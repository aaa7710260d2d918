SELECT *,
    100 * region_sales::DOUBLE / nullif(sum(region_sales) OVER (PARTITION BY genre_name), 0) AS region_share,
    region_share / nullif(
        100 * sum(region_sales) OVER (PARTITION BY region) / nullif(sum(region_sales) OVER (), 0), 0
    ) AS market_index
FROM (SELECT genre_name, region, sum(units)::BIGINT AS region_sales FROM regional_facts GROUP BY ALL)
