SELECT grouping(genre_name, platform_name, release_year)::INTEGER AS rollup_mask,
    genre_name, platform_name, release_year, count(*) AS fact_count,
    count(DISTINCT game_name) AS game_count, sum(COLUMNS('_sales$'))::BIGINT
FROM (SELECT *, year(release_date)::INTEGER AS release_year FROM facts)
GROUP BY CUBE (genre_name, platform_name, release_year)
HAVING fact_count > 0
