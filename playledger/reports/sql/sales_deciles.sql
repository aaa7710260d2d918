SELECT id, game_name, platform_name, global_sales,
    ntile(10) OVER (ORDER BY global_sales DESC, id, game_name, platform_name)::INTEGER AS decile
FROM facts
