WITH yearly AS (
    SELECT genre_name, year(release_date)::INTEGER AS release_year, sum(global_sales) AS units
    FROM facts
    WHERE release_date IS NOT NULL
    GROUP BY ALL
)
SELECT y.genre_name, y.release_year, y.units::BIGINT AS total_sales,
    100 * (y.units - earlier.units) / earlier.units AS growth_pct,
    sum(y.units) OVER (PARTITION BY y.genre_name ORDER BY y.release_year)::BIGINT AS running_sales,
    100 * y.units / sum(y.units) OVER (PARTITION BY y.release_year) AS year_share
FROM yearly y
LEFT JOIN yearly earlier ON earlier.genre_name = y.genre_name AND earlier.release_year = y.release_year - 1
