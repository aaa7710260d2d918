SELECT rule_name, (SELECT count(*) FROM judged_sales) - count(broken) AS passed_rows,
    count(broken) AS failed_rows
FROM (
    SELECT 'valid_' || unnest([
        'id', 'name', 'platform', 'year', 'genre', 'publisher',
        'na_sales', 'eu_sales', 'jp_sales', 'other_sales', 'global_sales']) AS rule_name
)
LEFT JOIN (SELECT unnest(string_split(failed_rules, ',')) AS broken FROM judged_sales)
    ON broken = rule_name
GROUP BY rule_name
