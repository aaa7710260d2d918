SELECT s.name, r.name AS matched_name, edit_distance
FROM (SELECT DISTINCT name FROM game_sales ANTI JOIN game_records USING (name)) s
JOIN (SELECT DISTINCT name FROM game_records) r ON abs(length(s.name) - length(r.name)) <= 2,
LATERAL (
    -- levenshtein counts bytes, so the pair's non-ASCII characters stand in as unused capitals.
    SELECT regexp_replace(lower(s.name || r.name), '[[:ascii:]]', '', 'g') AS wide,
        levenshtein(
            translate(lower(s.name), wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(lower(r.name), wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INTEGER AS edit_distance
)
WHERE edit_distance <= 2
QUALIFY row_number() OVER (PARTITION BY s.name ORDER BY edit_distance, r.name) = 1
