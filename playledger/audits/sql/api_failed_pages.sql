SELECT page_id, endpoint, batch_id, page_offset, http_status,
    CASE WHEN http_status = 200 THEN 'invalid_body' WHEN http_status <> 200 THEN 'http_error'
         ELSE 'timeout' END AS failure
FROM judged_pages
WHERE NOT good
