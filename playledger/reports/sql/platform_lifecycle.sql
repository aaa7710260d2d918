SELECT platform AS platform_name, min(yr) AS first_year, max(yr) AS last_year,
    first(yr ORDER BY units DESC, yr) AS peak_year, max(units)::BIGINT AS peak_sales,
    min(yr) FILTER (2 * so_far >= lifetime) AS half_year,
    min(yr) FILTER (10 * so_far >= 9 * lifetime) AS ninety_year,
    sum(units)::BIGINT AS total_sales
FROM (
    SELECT *, sum(units) OVER (PARTITION BY platform ORDER BY yr) AS so_far,
        sum(units) OVER (PARTITION BY platform) AS lifetime
    FROM (
        SELECT platform, sales_year::INTEGER AS yr, sum(global_sales) AS units
        FROM silver_sales
        WHERE platform IS NOT NULL
        GROUP BY ALL
    )
)
GROUP BY platform
