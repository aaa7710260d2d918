SELECT platform_name, count(*) - count(gap) AS undated_count,
    count(*) FILTER (gap = 0) AS same_year_count, count(*) FILTER (gap > 0) AS later_count,
    count(*) FILTER (gap < 0) AS earlier_count, avg(abs(gap)) AS mean_gap_years
FROM (SELECT platform_name, sales_year - year(release_date) AS gap FROM facts)
GROUP BY platform_name
