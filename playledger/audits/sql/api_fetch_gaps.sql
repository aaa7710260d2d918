WITH RECURSIVE used AS (
    SELECT endpoint, batch_id, page_offset, arg_min(len(objects), page_id) AS records
    FROM judged_pages
    WHERE good
    GROUP BY ALL
),
needed AS (
    SELECT DISTINCT endpoint, batch_id, 0 AS page_offset FROM api_pages
    UNION ALL
    SELECT endpoint, batch_id, page_offset + 500
    FROM needed JOIN used USING (endpoint, batch_id, page_offset)
    WHERE endpoint = 'popularity' AND records > 0
)
SELECT endpoint, batch_id, request_count, failed_count,
    coalesce(records, 0)::BIGINT AS record_count, page_offset AS resume_offset,
    CASE WHEN page_offset IS NOT NULL THEN 'incomplete'
         WHEN endpoint <> 'popularity' AND first_page >= 500 THEN 'capped'
         ELSE 'complete' END AS outcome
FROM (
    SELECT endpoint, batch_id, count(*) AS request_count, count(*) FILTER (NOT good) AS failed_count
    FROM judged_pages
    GROUP BY ALL
)
LEFT JOIN (
    SELECT endpoint, batch_id, sum(records) AS records, max(records) FILTER (page_offset = 0) AS first_page
    FROM used
    GROUP BY ALL
) USING (endpoint, batch_id)
LEFT JOIN (FROM needed ANTI JOIN used USING (endpoint, batch_id, page_offset)) USING (endpoint, batch_id)
