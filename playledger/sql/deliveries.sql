-- The archived CSV lines and catalog pages, parsed.
csv_fields AS (
    SELECT *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*)?,){1,11}') AS well_formed,
        [CASE WHEN cell NOT IN (
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
            ) THEN cell END
         FOR cell IN [
            CASE WHEN written LIKE '"%' THEN replace(written[2:-2], '""', '"') ELSE written END
            FOR written IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]] AS fields
    FROM sales_csv_lines
),
csv_judged AS (
    SELECT *,
        CASE WHEN NOT well_formed THEN 'unclosed quote or too many fields'
             WHEN fields[1] IS NOT NULL AND (NOT regexp_full_match(fields[1], '[+-]?[0-9]+')
                                             OR TRY_CAST(fields[1] AS BIGINT) IS NULL)
                 THEN 'field 1 is not a bigint'
             ELSE 'field ' || list_min([
                 n FOR n IN [4, 7, 8, 9, 10, 11]
                 IF NOT regexp_full_match(fields[n], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             ]) || ' is not a double'
        END AS reject_reason
    FROM csv_fields
    WHERE line_no <> 1 AND line_text <> ''
),
csv_sales AS (
    SELECT TRY_CAST(fields[1] AS BIGINT) AS sales_rank, fields[2] AS name, fields[3] AS platform,
        TRY_CAST(fields[4] AS DOUBLE) AS sales_year, fields[5] AS genre, fields[6] AS publisher,
        TRY_CAST(fields[7] AS DOUBLE) AS na_sales, TRY_CAST(fields[8] AS DOUBLE) AS eu_sales,
        TRY_CAST(fields[9] AS DOUBLE) AS jp_sales, TRY_CAST(fields[10] AS DOUBLE) AS other_sales,
        TRY_CAST(fields[11] AS DOUBLE) AS global_sales
    FROM csv_judged
    WHERE reject_reason IS NULL
),
judged_pages AS (
    SELECT *, coalesce(len([o FOR o IN objects IF json_type(o) IS DISTINCT FROM 'OBJECT']) = 0, false) AS good
    FROM (
        SELECT * EXCLUDE (body),
            CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\[')
                 THEN json_extract(body, '$[*]') END AS objects
        FROM api_pages
    )
),
page_objects AS (
    SELECT page_id, endpoint, fetched_at,
        generate_subscripts(objects, 1)::INTEGER AS record_no, unnest(objects) AS o
    FROM judged_pages
    WHERE good
),
fetched_games AS (
    SELECT page_id, record_no, fetched_at, TRY_CAST(o ->> 'id' AS BIGINT) AS id, o ->> 'name' AS name,
        TRY_CAST(o ->> 'first_release_date' AS BIGINT) AS first_release_date,
        TRY_CAST(o ->> 'total_rating' AS DOUBLE) AS total_rating,
        TRY_CAST(o ->> 'total_rating_count' AS BIGINT) AS total_rating_count
    FROM page_objects
    WHERE endpoint = 'games'
),
fetched_readings AS (
    SELECT page_id, record_no, TRY_CAST(o ->> 'id' AS BIGINT) AS id,
        TRY_CAST(o ->> 'game_id' AS BIGINT) AS game_id,
        TRY_CAST(o ->> 'popularity_type' AS BIGINT) AS popularity_type,
        TRY_CAST(o ->> 'value' AS DOUBLE) AS metric_value
    FROM page_objects
    WHERE endpoint = 'popularity'
),
fetched_types AS (
    SELECT TRY_CAST(o ->> 'id' AS BIGINT) AS id, o ->> 'name' AS name,
        TRY_CAST(o ->> 'popularity_source' AS BIGINT) AS popularity_source
    FROM page_objects
    WHERE page_id = (SELECT max(page_id) FROM judged_pages WHERE good AND endpoint = 'types')
        AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1
)
