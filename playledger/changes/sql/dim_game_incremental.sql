WITH offered AS (
    SELECT name, false AS is_new FROM silver_sales
    UNION ALL
    SELECT name, true
    FROM sales_revisions
    WHERE withdrawn IS NOT TRUE AND sales_rank > 0 AND global_sales >= 1
        AND sales_year BETWEEN 1000 AND 9999 AND sales_year = floor(sales_year)
        AND TRY_CAST(trunc(COLUMNS('_sales$') * 1e6) AS BIGINT) >= 0
),
keyed AS (
    SELECT *, row_number() OVER (ORDER BY is_new, game_name NULLS LAST) AS game_key
    FROM (SELECT name AS game_name, bool_and(is_new) AS is_new FROM offered GROUP BY name)
)
SELECT game_name, is_new, if(is_new, NULL, game_key) AS first_key, game_key FROM keyed
