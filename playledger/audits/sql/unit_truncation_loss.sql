SELECT sales_column, count(*) AS row_count,
    count(*) FILTER (round(millions * 1e6) <> trunc(millions * 1e6)) AS affected_rows,
    sum(trunc(millions * 1e6)::BIGINT)::BIGINT AS stored_units,
    sum(round(millions * 1e6) - trunc(millions * 1e6))::BIGINT AS lost_units
FROM (SELECT unnest(input_row) FROM judged_sales WHERE failed_rules = '')
UNPIVOT (millions FOR sales_column IN (na_sales, eu_sales, jp_sales, other_sales, global_sales))
GROUP BY sales_column
