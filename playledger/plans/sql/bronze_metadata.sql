SELECT * EXCLUDE (release_date) FROM bronze_metadata
