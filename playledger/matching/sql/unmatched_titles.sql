WITH lost AS (
    SELECT name, count(*) AS lost_rows, sum(global_sales)::BIGINT AS lost_sales,
        regexp_replace(lower(strip_accents(name)), '[^\pL\p{Nd}]', '', 'g') AS match_key
    FROM silver_sales ANTI JOIN game_records USING (name)
    WHERE name IS NOT NULL
    GROUP BY name
)
SELECT lost.name, lost_rows, lost_sales, min(id) AS suggested_id,
    arg_min(r.name, id) AS suggested_name, count(DISTINCT id) AS candidate_count
FROM lost
LEFT JOIN game_records r
    ON nullif(match_key, '') = regexp_replace(lower(strip_accents(r.name)), '[^\pL\p{Nd}]', '', 'g')
GROUP BY ALL
