WITH texts AS (
  SELECT row_number() OVER () AS row_no, *,
    regexp_extract_all(
      translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
  SELECT id, span, array_to_string(words[start:start + span - 1], ' ') AS passage
  FROM (SELECT id, words, least(len(words), 10) AS span,
          unnest(range(1, greatest(len(words) - 8, 2))) AS start
        FROM texts WHERE is_item AND len(words) > 0)
), doc_windows AS (
  SELECT row_no, start, span, array_to_string(words[start:start + span - 1], ' ') AS passage
  FROM (SELECT row_no, words, unnest(range(1, len(words) + 1)) AS start
        FROM texts WHERE NOT is_item),
    (SELECT DISTINCT span FROM item_windows)
), hits AS (
  SELECT row_no, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(id::VARCHAR))) AS items
  FROM (SELECT row_no, id, unnest(range(start, start + span)) AS word
        FROM doc_windows JOIN item_windows USING (span, passage))
  GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
  coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
  n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
