SELECT row_number() OVER (ORDER BY platform_name NULLS LAST) AS platform_key,
    platform_name, platform_category, manufacturer
FROM hardware
