SELECT genre_name, region,
    row_number() OVER (PARTITION BY genre_name, region ORDER BY sum(units) DESC, game_name)::INTEGER AS place,
    game_name, sum(units)::BIGINT AS region_sales
FROM regional_facts
GROUP BY genre_name, region, game_name
HAVING sum(units) > 0
QUALIFY place <= 10
