WITH cells AS (
    SELECT field_no, fields[field_no] AS cell,
        CASE WHEN cell IS NULL THEN 'missing'
             WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN 'integer'
             WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'decimal'
             ELSE 'text' END AS kind
    FROM (SELECT fields, unnest(range(1, 12)) AS field_no FROM csv_judged WHERE well_formed)
),
counts AS (
    SELECT field_no,
        count(*) FILTER (kind = 'missing') AS missing_count,
        count(*) FILTER (kind = 'integer') AS integer_count,
        count(*) FILTER (kind = 'decimal') AS decimal_count,
        count(*) FILTER (kind = 'text') AS text_count
    FROM range(1, 12) numbers(field_no) LEFT JOIN cells USING (field_no)
    GROUP BY field_no
)
SELECT field_no::INTEGER AS field_no,
    lower((SELECT arg_min(fields, line_id) FROM csv_fields WHERE line_no = 1)[field_no]) AS column_name,
    CASE WHEN text_count > 0 THEN 'string'
         WHEN integer_count > 0 AND decimal_count + missing_count = 0 THEN 'bigint'
         ELSE 'double' END AS inferred_type,
    missing_count, integer_count, decimal_count, text_count
FROM counts
