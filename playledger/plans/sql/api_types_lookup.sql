SELECT * FROM fetched_types ORDER BY id
