SELECT regexp_replace(trim(split_part(name, ':', 1), ' '), ' ([0-9]+|[IVX]+)$', '') AS franchise,
    count(*) AS entry_count, sum(units)::BIGINT AS total_sales,
    first(name ORDER BY first_year, name) AS first_title,
    last(name ORDER BY first_year, name) AS latest_title,
    last(units ORDER BY first_year, name) / first(units ORDER BY first_year, name) AS latest_to_first
FROM (
    SELECT name, min(sales_year) AS first_year, sum(global_sales) AS units
    FROM silver_sales
    WHERE name IS NOT NULL
    GROUP BY name
)
GROUP BY franchise
HAVING entry_count >= 2
