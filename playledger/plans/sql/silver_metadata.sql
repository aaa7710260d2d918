SELECT * FROM silver_metadata
