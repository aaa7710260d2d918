SELECT platform_count, count(*) AS game_count, sum(units)::BIGINT AS total_sales,
    sum(units) / count(*) AS mean_sales, 100 * sum(lead_units) / sum(units) AS lead_share
FROM (
    SELECT count(*)::INTEGER AS platform_count, sum(sold) AS units, max(sold) AS lead_units
    FROM (SELECT game_name, platform_name, sum(global_sales) AS sold FROM facts GROUP BY ALL)
    GROUP BY game_name
)
GROUP BY platform_count
