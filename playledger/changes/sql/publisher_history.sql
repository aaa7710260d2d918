WITH counted AS (
    SELECT sales_rank, revised_at, publisher, withdrawn IS TRUE AS gone
    FROM sales_revisions
    WHERE sales_rank IS NOT NULL AND revised_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sales_rank, revised_at ORDER BY revision_id DESC) = 1
),
runs AS (
    SELECT *, lead(revised_at) OVER (PARTITION BY sales_rank ORDER BY revised_at) AS next_at,
        row_number() OVER (PARTITION BY sales_rank ORDER BY revised_at)
            - row_number() OVER (PARTITION BY sales_rank, gone, publisher ORDER BY revised_at) AS run
    FROM counted
)
SELECT sales_rank,
    row_number() OVER (PARTITION BY sales_rank ORDER BY min(revised_at))::INTEGER AS version_no,
    publisher, min(revised_at) AS valid_from, last(next_at ORDER BY revised_at) AS valid_to,
    valid_to IS NULL AS is_current
FROM runs
WHERE NOT gone
GROUP BY sales_rank, publisher, run
