-- The rows of bronze, silver and gold, from chart, games, readings and reading_types.
candidates AS (
    SELECT chart AS input_row, sales_rank AS id, name, platform, sales_year, genre, publisher,
        TRY_CAST(trunc(COLUMNS('_sales$') * 1e6) AS BIGINT)
    FROM chart
    WHERE chart.global_sales >= 1 AND NOT isnan(chart.global_sales)
),
judged_sales AS (
    SELECT *, concat_ws(',',
        if(eu_sales >= 0, NULL, 'valid_eu_sales'),
        if(global_sales >= 0, NULL, 'valid_global_sales'),
        if(id > 0, NULL, 'valid_id'),
        if(jp_sales >= 0, NULL, 'valid_jp_sales'),
        if(na_sales >= 0, NULL, 'valid_na_sales'),
        if(other_sales >= 0, NULL, 'valid_other_sales'),
        if(sales_year BETWEEN 1000 AND 9999 AND sales_year = floor(sales_year), NULL, 'valid_year')
    ) AS failed_rules
    FROM candidates
),
silver_sales AS (SELECT * EXCLUDE (input_row, failed_rules) FROM judged_sales WHERE failed_rules = ''),
best_records AS (
    SELECT *, if(isnan(total_rating), NULL, total_rating) AS rating,
        DATE '1970-01-01' + floor(first_release_date / 86400)::INTEGER AS release_date
    FROM games
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY name
        ORDER BY rating IS NULL, first_release_date NULLS LAST, id NULLS LAST, arrival) = 1
),
first_scores AS (
    SELECT game_id,
        replace(lower(coalesce(t.name, popularity_type::VARCHAR)), ' ', '_') || '_score' AS score_column,
        first(metric_value ORDER BY r.id NULLS LAST, arrival) AS score
    FROM readings r LEFT JOIN reading_types t ON t.id = popularity_type
    WHERE game_id IS NOT NULL AND popularity_type IS NOT NULL AND NOT isnan(metric_value)
    GROUP BY ALL
),
catalog_metadata AS (
    SELECT id, name, first_release_date, release_date, rating, total_rating_count AS rating_count, game_id,
        max(score) FILTER (score_column = 'want_to_play_score') AS want_to_play_score,
        max(score) FILTER (score_column = 'played_score') AS played_score,
        max(score) FILTER (score_column = 'total_reviews_score') AS total_reviews_score,
        count(score)::INTEGER AS score_count
    FROM best_records LEFT JOIN first_scores ON id = game_id
    GROUP BY ALL
),
bronze_metadata AS (FROM catalog_metadata SEMI JOIN silver_sales USING (name)),
silver_metadata AS (
    SELECT id, name, release_date, coalesce(rating, 0) AS rating,
        coalesce(rating_count, 0) AS rating_count, game_id,
        coalesce(want_to_play_score * 1e7, 0) AS want_to_play_score,
        coalesce(played_score * 1e7, 0) AS played_score,
        coalesce(total_reviews_score, 0) AS total_reviews_score
    FROM bronze_metadata
),
calendar_days AS (
    SELECT unnest(generate_series(min(release_date), max(release_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM silver_metadata
),
hardware AS (
    SELECT DISTINCT platform AS platform_name,
        CASE WHEN platform IN ('Wii', 'NES', 'SNES', 'N64', 'GC', 'WiiU', 'GB', 'DS', 'GBA', '3DS') THEN 'Nintendo'
             WHEN platform IN ('PS', 'PS2', 'PS3', 'PS4', 'PSV', 'PSP') THEN 'Sony'
             WHEN platform IN ('X360', 'XB', 'XOne') THEN 'Microsoft'
             WHEN platform IN ('GEN', 'DC', 'SAT', 'SCD') THEN 'Sega'
             ELSE 'Other' END AS manufacturer,
        CASE WHEN platform IN ('GB', 'DS', 'GBA', '3DS', 'PSP') THEN 'Handheld'
             WHEN manufacturer <> 'Other' THEN 'Console'
             WHEN platform = 'PC' THEN 'PC'
             ELSE 'Other' END AS platform_category
    FROM silver_sales
),
facts AS (
    SELECT s.id, name AS game_name, platform AS platform_name, genre AS genre_name,
        publisher AS publisher_name, sales_year, release_date,
        na_sales, eu_sales, jp_sales, other_sales, global_sales,
        rating, rating_count, want_to_play_score, played_score, total_reviews_score
    FROM silver_sales s JOIN silver_metadata USING (name)
    WHERE platform IS NOT NULL AND genre IS NOT NULL AND publisher IS NOT NULL
),
regional_facts AS (
    SELECT genre_name, game_name,
        unnest(['North America', 'Europe', 'Japan', 'Other']) AS region,
        unnest([na_sales, eu_sales, jp_sales, other_sales]) AS units
    FROM facts
),
scorecard AS (
    SELECT game_name, genre_name, publisher_name, platform_name, release_year,
        round((units / 1e6)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS total_sales_millions,
        round(COLUMNS('_(score|hype|engagement|gap)$')::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE
    FROM (
        SELECT *, quality_score - commercial_score AS quality_gap
        FROM (
            SELECT COLUMNS('_name$'), release_year, commercial_score AS units,
                100 * (COLUMNS('_(score|hype|engagement)$') - min(COLUMNS('_(score|hype|engagement)$')) OVER ())
                / nullif(max(COLUMNS('_(score|hype|engagement)$')) OVER ()
                         - min(COLUMNS('_(score|hype|engagement)$')) OVER (), 0)
            FROM (
                SELECT game_name, genre_name, publisher_name, platform_name,
                    year(release_date)::INTEGER AS release_year,
                    sum(global_sales)::DOUBLE AS commercial_score, max(rating) AS quality_score,
                    max(want_to_play_score) AS pre_launch_hype, max(played_score) AS player_engagement
                FROM facts
                WHERE release_date IS NOT NULL
                GROUP BY ALL
            )
        )
    )
)
