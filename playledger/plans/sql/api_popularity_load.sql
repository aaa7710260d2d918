SELECT * FROM fetched_readings
