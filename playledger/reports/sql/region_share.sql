SELECT *, 100 * region_sales::DOUBLE / nullif(sum(region_sales) OVER (), 0) AS region_share
FROM (
    SELECT unnest(['North America', 'Europe', 'Japan', 'Other']) AS region,
        unnest([sum(na_sales), sum(eu_sales), sum(jp_sales), sum(other_sales)])::BIGINT AS region_sales
    FROM facts
)
ORDER BY region_sales DESC
