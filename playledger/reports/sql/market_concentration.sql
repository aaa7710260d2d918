WITH numbered AS (
    SELECT genre_name, publisher_name, global_sales::HUGEINT AS x,
        row_number() OVER (PARTITION BY genre_name ORDER BY global_sales) AS i,
        count(*) OVER (PARTITION BY genre_name) AS n,
        sum(global_sales) OVER (PARTITION BY genre_name) AS genre_units
    FROM facts
),
per_publisher AS (
    SELECT genre_name, publisher_name, n, genre_units,
        sum((2 * i - n - 1) * x) AS spread, 100 * sum(x) / genre_units AS pct
    FROM numbered
    GROUP BY genre_name, publisher_name, n, genre_units
)
SELECT genre_name, n AS fact_count, count(*) AS publisher_count,
    sum(spread) / (n * genre_units) AS gini, sum(pct * pct) AS hhi
FROM per_publisher
GROUP BY genre_name, n, genre_units
